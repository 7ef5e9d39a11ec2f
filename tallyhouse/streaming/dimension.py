"""Keep the product dimension current from staged product changes read as a stream.

Products are dealt over buckets by id. Each micro-batch is merged with ``foreachBatch`` and rewrites only the buckets of
its own products; the files of all others stay as they are. Rows may arrive in any order of run date: an earlier day
arriving later reorders that product's versions as the one-pass build would. Surrogate keys follow the order in which
products first appear, which a late day may change for every product, so they are numbered when the dimension is read.
The log of loads records the batch id of each, so a batch replayed after a restart is recognised and not applied twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import schemas
from tallyhouse.functions.clock import load_clock
from tallyhouse.operators import scd2
from tallyhouse.session import work_dir
from tallyhouse.sources.parts import PART, PartedTable
from tallyhouse.streaming.staging import single_file_glob

COUNTED = ["id", *scd2.ATTRIBUTES, "last_update", "execution_date"]
VERSIONS = schemas.struct(("id", schemas.BIGINT), ("name", schemas.STRING), ("category", schemas.STRING),
                          ("sub_category", schemas.STRING), ("last_update", schemas.TS), ("execution_date", schemas.DATE),
                          ("valid_from", schemas.DATE), ("valid_to", schemas.DATE), ("processed_dttm", schemas.TS))
BUCKETS = 64


class StreamingDimension:
    """The versions of all products in buckets; ``buckets`` is fixed when the table is created."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.table = PartedTable(spark, root, VERSIONS)
        self.buckets = buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("string")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch into the buckets of its products and publish them."""
        entry = self.table.latest()
        if entry is not None and entry["batch_id"] >= batch_id:
            return
        touched = [r[0] for r in batch.select(self._bucket().alias(PART)).distinct().collect()]  # at most one per bucket
        counted = scd2.latest_per_id_day(self.table.read(touched).select(*COUNTED).unionByName(batch.select(*COUNTED)))
        versions = scd2.version_rows(counted).withColumn("processed_dttm", load_clock(None))
        self.table.publish(versions.withColumn(PART, self._bucket()), replaced=touched, batch_id=batch_id)

    def read(self) -> DataFrame:
        """The dimension as the one-pass build of all rows so far would give it."""
        versions = self.table.read()
        return versions.join(scd2.number_products(versions), "id").select(*scd2.DIMENSION_COLUMNS)


def start_dimension_stream(spark: SparkSession, source: str, dimension: StreamingDimension, checkpoint: str,
                           available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Start merging staged product rows from ``source`` into ``dimension``."""
    reader = spark.readStream.schema(schemas.STAGED_PRODUCTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(source).writeStream.foreachBatch(dimension.merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streamed_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension kept up to date by a stream of staged product rows."""
    root = work_dir(spark, "stream-dds-products")
    dimension = StreamingDimension(spark, root)
    query = start_dimension_stream(spark, single_file_glob(f"{source_dir.rstrip('/')}/product_stage.parquet"),
                                   dimension, f"{root}/checkpoint")
    query.awaitTermination()
    return dimension.read()
