"""Build header and country lookups from the configured aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from gleanery.functions.text import match_key


def build_lookup(name_aliases: DataFrame) -> DataFrame:
    """Return one `canonical` name per `kind` and `match_key`, resolving conflicts by the highest `entry_no`."""
    return name_aliases.groupBy("kind", match_key("spelling").alias("match_key")).agg(
        max_by("canonical", "entry_no").alias("canonical"),
        count("*").alias("entries"),
        (F.min("canonical") != F.max("canonical")).alias("conflicting"),
    )
