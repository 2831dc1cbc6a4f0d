"""Vector-to-vector operators. Labels must be extracted into columns before they can be used as keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.labels import extract_label, anchor_pattern
from wellwatch.functions.numbers import meets_threshold, ieee_divide
from wellwatch.functions.text import choose, fill_template
from wellwatch.operators.frames import max_row_per_key


def with_labels(vector: DataFrame, *labels: str) -> DataFrame:
    """Add a column for each label, with an empty string where the label is missing."""
    return vector.withColumns({label: extract_label(label) for label in labels})


def label_replace(
    vector: DataFrame, target: str, replacement: str, source: str, pattern: str
) -> DataFrame:
    """Add column `target`, built from the capture groups (`$1`) of a match on label `source`.

    If `source` does not fully match, the column falls back to the row's existing `target` label, if any.
    """
    anchored = anchor_pattern(pattern)
    replaced = F.regexp_replace(extract_label(source), anchored, replacement)
    return vector.withColumn(
        target,
        F.when(extract_label(source).rlike(anchored), replaced).otherwise(
            extract_label(target)
        ),
    )


def annotate(vector: DataFrame, **templates: str) -> DataFrame:
    """Add string columns rendered from templates such as `legend='rx - {interface}'`."""
    return vector.withColumns(
        {name: fill_template(template) for name, template in templates.items()}
    )


def compare_filter(
    vector: DataFrame, op: str, threshold: float, decimals: int | None = None
) -> DataFrame:
    """Keep rows whose value, optionally rounded to `decimals`, meets the threshold. NaN never matches."""
    return vector.filter(meets_threshold(F.col("value"), op, threshold, decimals))


def compare_bool(vector: DataFrame, op: str, threshold: float) -> DataFrame:
    """Replace each value with 1 if it meets the threshold and 0 otherwise."""
    return vector.withColumn(
        "value", meets_threshold(F.col("value"), op, threshold).cast("double")
    )


def sum_by(vector: DataFrame, *keys: str) -> DataFrame:
    """Sum values by `keys` and tick. Ticks with no input produce no row."""
    return vector.groupBy(*keys, "tick").agg(F.sum("value").alias("value"))


def sum_series(vector: DataFrame) -> DataFrame:
    """Sum all series by deployment (`job`) and tick."""
    return sum_by(vector, "job")


def divide_series(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Divide `left` by `right`, joined one-to-one on `join_keys` and tick. Unmatched rows are dropped."""
    divisors = right.select(*join_keys, "tick", F.col("value").alias("divisor"))
    return left.join(divisors.hint("merge"), [*join_keys, "tick"]).select(
        *join_keys, "tick", ieee_divide(F.col("value"), F.col("divisor")).alias("value")
    )


def and_series(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Semi-join `left` to `right` on `join_keys` and tick, using null-safe equality for `join_keys`."""
    # Plain equality would push not-null filters down to both sides, preventing shuffle reuse by other
    # consumers of the same vector.
    key_conditions = [
        F.col(f"kept.{name}").eqNullSafe(F.col(f"other.{name}")) for name in join_keys
    ]
    same_tick = F.col("kept.tick") == F.col("other.tick")
    return left.alias("kept").join(
        right.alias("other").hint("merge"), [*key_conditions, same_tick], "left_semi"
    )


def last_not_null(vector: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key whose value is neither null nor NaN."""
    valid_df = vector.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return max_row_per_key(valid_df, keys, ["tick"])


def threshold_bands(
    vector: DataFrame, thresholds: Mapping[float, str], decimals: int | None = None
) -> DataFrame:
    """Add `band`: the name of the highest threshold that the value meets, or null for NaN."""
    band = F.lit(None).cast("string")
    for threshold, name in sorted(thresholds.items()):
        band = F.when(
            meets_threshold(F.col("value"), ">=", threshold, decimals), name
        ).otherwise(band)
    return vector.withColumn("band", band)


def map_values(
    vector: DataFrame, output_col: str, mapping: Mapping[float, str]
) -> DataFrame:
    """Add `output_col` by looking up each value in `mapping`. Unmapped values give null."""
    return vector.withColumn(output_col, choose(F.col("value"), mapping))
