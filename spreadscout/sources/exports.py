"""Builders for feed documents that can be written as input files for the load jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscout.operators.history import DAY_KEY, DAY_VALUE_COLUMNS
from spreadscout.operators.skew import lookup_join
from spreadscout.schemas import STRING
from spreadscout.sources import feeds, layouts
from spreadscout.sources.documents import parse_json_records, extract_raw_json


def build_history_documents(history: DataFrame, items: DataFrame) -> DataFrame:
    """Serialize each item's history as the JSON `body` of a feed file. `items` must be distinct."""
    source_names = {field.column: field.source for field in feeds.HISTORY.fields}
    record = F.struct(
        F.concat(F.col("trade_date").cast("string"), F.lit("T00:00:00")).alias("date"),
        *(F.col(name).alias(source_names[name]) for name in DAY_VALUE_COLUMNS),
        *(
            F.col(name).cast("string").alias(f"{source_names[name]}_str")
            for name in ("volume", "order_count")
        ),
    )
    # Collapse duplicates to a count for the shuffle, and expand them only in the final document.
    distinct_rows = (
        lookup_join(history, items, ["type_id"], "left_semi")
        .groupBy(*DAY_KEY, *DAY_VALUE_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    entry = F.struct("trade_date", F.to_json(record).alias("text"), "copies")
    history_by_item = distinct_rows.groupBy("type_id").agg(
        F.sum("copies").alias("n_records"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.sum(F.col("volume") * F.col("copies")).alias("units"),
        F.sort_array(F.collect_list(entry)).alias("entries"),
    )
    json_records = F.flatten(
        F.transform(
            "entries", lambda x: F.array_repeat(x["text"], x["copies"].cast("int"))
        )
    )
    return items.join(history_by_item, "type_id", "left").select(
        "type_id",
        F.zeroifnull("n_records").alias("n_records"),
        "first_date",
        "last_date",
        "units",
        F.concat(
            F.lit('{"items":['), F.concat_ws(",", json_records), F.lit("]}")
        ).alias("body"),
    )


def build_order_book_documents(side_files: DataFrame, items: DataFrame) -> DataFrame:
    """Build one JSON array per item: buy records, then sell records. `items` must be distinct.

    Records are not validated. `buy_status` and `sell_status` report whether each side's file is
    "ok", "missing" or "unreadable", and `body` is null unless both are ok.
    """
    item_files = (
        side_files.filter(layouts.SIDES.matches())
        .withColumn("type_id", layouts.path_item())
        .join(items, "type_id", "left_semi")
    )
    records = parse_json_records(F.col("body"), STRING, under="items")
    order_ids = F.transform(
        records, lambda text: F.get_json_object(text, "$.id").try_cast("long")
    )
    elements = F.regexp_replace(
        extract_raw_json(F.col("body"), "$.items"), r"\A\[|]\z", ""
    )
    content = F.struct(order_ids.alias("ids"), elements.alias("text"))
    sides = (
        item_files.select(
            "type_id", layouts.path_subfolder().alias("side"), content.alias("content")
        )
        .groupBy("type_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("side", "content"))).alias(
                "sides"
            )
        )
    )
    buys = F.col("sides")["buy"]
    sells = F.col("sides")["sell"]
    all_ids = F.concat(buys["ids"], sells["ids"])
    orders_json = F.array_join(
        F.array_remove(F.array(buys["text"], sells["text"]), ""), ","
    )

    def get_status(side: Column) -> Column:
        parse_status = F.when(side["ids"].isNull(), "unreadable").otherwise("ok")
        return F.when(side.isNull(), "missing").otherwise(parse_status)

    return items.join(sides, "type_id", "left").select(
        "type_id",
        F.array_size(buys["ids"]).cast("long").alias("n_buys"),
        F.array_size(sells["ids"]).cast("long").alias("n_sells"),
        all_ids.alias("order_ids"),
        F.when(
            all_ids.isNotNull(), F.concat(F.lit("["), orders_json, F.lit("]"))
        ).alias("body"),
        get_status(buys).alias("buy_status"),
        get_status(sells).alias("sell_status"),
    )
