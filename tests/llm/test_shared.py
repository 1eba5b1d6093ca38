import pyarrow as pa
from pyspark.sql import functions as F

from tickstream.llm.shared import BATCH_BYTES, saved


def test_workers_get_long_texts_in_small_batches(spark):
    texts = saved(spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("long "), 1000).alias("text")), "long-texts")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    got = texts.mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(r["rows"] for r in got) == 4000
    assert max(r["bytes"] for r in got) < 1.1 * BATCH_BYTES
