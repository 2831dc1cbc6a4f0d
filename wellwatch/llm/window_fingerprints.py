"""SimHash fingerprints of sliding windows over a text, using only native Spark SQL expressions.

A window's features are its word bigram hashes. The majority vote is computed for all 64 bits at once by a
tree of bitwise full adders, which Spark compiles to a few hundred instructions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64

# Each letter from U+3000 upwards counts as a word, since those scripts are mostly written without spaces.
_WORD_PATTERN = r"[[\p{LD}&&[\x00-\x{2FFF}]]\p{M}]+|\p{LD}\p{M}*"


def words(text: Column | str) -> Column:
    """Tokenize a text into lowercased alphanumeric runs and single ideographs. Null input returns null."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def bigram_hashes(words_column: str) -> Column:
    """Hash each pair of adjacent words."""
    num_bigrams = F.greatest(F.size(words_column) - 1, F.lit(0))
    left_words, right_words = (
        F.slice(words_column, start, num_bigrams) for start in (1, 2)
    )
    return F.zip_with(
        left_words, right_words, lambda left, right: F.xxhash64(left, right)
    )


def window_fingerprints(df: DataFrame, max_width: int) -> DataFrame:
    """Return the `key`, `width`, `start` and `fingerprint` of each sliding window in each row.

    Input rows have a `key`, an array of `hashes` and a window `width`. Windows advance one hash at a time.
    A fingerprint bit is set if it is set in more than half of the window's hashes.
    """
    last_start = F.size("hashes") - F.col("width")
    windows_df = df.withColumn(
        "start", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    windows_df = windows_df.withColumn(
        "hashes", F.expr("coalesce(slice(hashes, start + 1, width), array())")
    )
    vote_exprs = []
    for position in range(2 ** max_width.bit_length() - 1):
        # Pad positions beyond the window with alternating all-zero and all-one votes to preserve the majority.
        vote_expr = f"get(hashes, {position})" if position < max_width else "NULL"
        vote_exprs.append(
            f"coalesce({vote_expr}, {-(position % 2)}L) AS vote_{position}"
        )
    return _bitwise_majority(
        windows_df.selectExpr("struct(key, width, start) AS window", *vote_exprs)
    )


def _bitwise_majority(df: DataFrame) -> DataFrame:
    """Sum 2**n - 1 vote columns per bit position. The most significant bit of each count is the majority.

    A full adder reduces three bits of equal weight to a sum bit of that weight and a carry of twice that.
    """
    vote_cols = df.columns[1:]
    cols_by_weight = [vote_cols, *[[] for _ in range(len(vote_cols).bit_length() - 1)]]
    # Unpacking the struct makes the first adder stage use every input more than once, so Spark generates a
    # separate method for it. Combined with the code that reads the votes, it would be too large to JIT-compile.
    passthrough_cols = ["window.key", "window.width", "window.start"]
    while not cols_by_weight[-1]:
        adder_exprs = []
        stage_inputs = [list(cols) for cols in cols_by_weight]
        for weight, cols in enumerate(stage_inputs):
            for a, b, c in zip(cols[::3], cols[1::3], cols[2::3]):
                adder_exprs += [
                    f"{a} ^ {b} ^ {c} AS {a}s",
                    f"({a} & {b}) | ({c} & ({a} | {b})) AS {a}c",
                ]
                cols_by_weight[weight] = [*cols_by_weight[weight][3:], f"{a}s"]
                cols_by_weight[weight + 1].append(f"{a}c")
        df = df.selectExpr("*", *passthrough_cols, *adder_exprs)
        passthrough_cols = []
    return df.select(
        "key", "width", "start", F.col(cols_by_weight[-1][0]).alias("fingerprint")
    )
