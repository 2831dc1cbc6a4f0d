"""Tests that the Arrow batch size limit bounds worker memory without truncating text."""

import pyarrow as pa
import pyarrow.compute as pc

from wellwatch.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    configure_arrow_batch_size,
)


def test_limits_batch_size_without_truncating_oversized_text(spark):
    def measure_text_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"sizes": [pc.binary_length(batch["text"]).to_pylist()]}
            )

    session = spark.newSession()
    configure_arrow_batch_size(session)
    short_size = BATCH_BYTES // 8
    long_size = 2 * BATCH_BYTES
    ids_df = session.range(30, numPartitions=1)
    texts_df = ids_df.selectExpr(
        f"repeat('a', if(id = 29, {long_size}, {short_size})) AS text"
    )
    sizes_per_batch = [
        row.sizes
        for row in texts_df.mapInArrow(
            measure_text_sizes, "sizes array<bigint>"
        ).collect()
    ]
    assert [size for sizes in sizes_per_batch for size in sizes] == [
        short_size
    ] * 29 + [long_size]
    assert all(sum(sizes[:-1]) <= BATCH_BYTES for sizes in sizes_per_batch)


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "1m")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "1m"
