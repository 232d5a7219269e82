"""Session settings that tune how work is distributed. They do not affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Lookup tables with an uncompressed size below this threshold are broadcast.
BROADCAST_BYTES = Setting("spark.gleanery.broadcastBytes", 16 * 2**20)

# In a shuffle join, a skewed key is split into one bucket per this many rows.
HOT_KEY_ROWS = Setting("spark.gleanery.hotKeyRows", 200_000)

# Configuration with up to this many entries is inlined in the query plan instead of being joined.
INLINE_ENTRIES = Setting("spark.gleanery.inlineEntries", 500)

# Maximum number of entries fetched per chunk when listing a folder.
LISTING_CHUNK_FILES = Setting("spark.gleanery.listingChunkFiles", 100_000)

# Minimum number of rows per slice when splitting ordered data into ranges.
MIN_SLICE_ROWS = Setting("spark.gleanery.minSliceRows", 2_000)

# A CSV file above this size is read in parallel splits instead of as a single value.
WHOLE_FILE_BYTES = Setting("spark.gleanery.wholeFileBytes", 64 * 2**20)
