"""Text corpus preprocessing for language model training.

| Module            | Purpose                                                          |
| ----------------- | ---------------------------------------------------------------- |
| `warc`            | Archive web pages as WARC records with deduplicated payloads     |
| `extraction`      | Extract the main text from HTML pages                            |
| `quality`         | Filter out short or repetitive documents                         |
| `near_duplicates` | Cluster near-duplicate documents by word shingle similarity      |
| `substrings`      | Remove duplicate passages that appear earlier in the corpus      |
| `decontamination` | Detect benchmark passages in documents                           |
| `pseudonyms`      | Replace PII with keyed, format-preserving pseudonyms             |
| `chat`            | Render conversations as training windows with loss masks         |
| `mixing`          | Resample documents to match target source proportions            |
| `sharding`        | Split rows into shards of roughly equal size                     |

`queries` applies each of these to a directory of tables, and the remaining modules are helpers.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
