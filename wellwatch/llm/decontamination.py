"""Detect benchmark contamination in documents using only Spark SQL expressions.

1. For each benchmark item, choose the largest window width at which every sufficiently similar passage must
   contain one of its windows unedited, and fingerprint all its windows of that width. Fingerprint the sliding
   windows of every document at each width in use.
2. Split the fingerprints into `NUM_FINGERPRINT_BLOCKS` blocks. Two fingerprints within the Hamming radius differ
   by at most `radius // NUM_FINGERPRINT_BLOCKS` bits in some block, so an index of the items' blocks and their
   bit-flipped variants finds every such candidate pair.
3. Compare every item-length passage around a candidate pair with the item, using the exact cosine similarity
   of their weighted shingles.

This finds every passage that meets the similarity threshold, however it was edited. Case, whitespace and
punctuation are ignored. Items shorter than one shingle are matched exactly, by the hash of their word sequence.
"""

from collections.abc import Iterator
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellwatch.llm.corpus import document_key, temp_column_name
from wellwatch.llm.window_fingerprints import (
    FINGERPRINT_BITS,
    bigram_hashes,
    window_fingerprints,
    words,
)
from wellwatch.operators.frames import union_all
from wellwatch.operators.joins import lookup_join, size_aware_join
from wellwatch.sources.workspace import materialize_as_table

NUM_FINGERPRINT_BLOCKS = 4
HAMMING_RADIUS = 7
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
INDEX_ROWS_PER_PASS = 2**21
INDEX_BROADCAST_BYTES = 128 * 2**20

# Window widths in bigrams. The smallest spans one shingle; wider windows produce fewer false positives.
WINDOW_WIDTHS = (SHINGLE_WORDS - 1, 7)

_BLOCK_BITS = FINGERPRINT_BITS // NUM_FINGERPRINT_BLOCKS
_DECIMALS = 9


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    radius: int = HAMMING_RADIUS,
    min_similarity: float = MIN_SIMILARITY,
    rows_per_pass: int = INDEX_ROWS_PER_PASS,
    broadcast_limit: int = INDEX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the most similar passage for each matching pair of document and benchmark item.

    Each row has the document's `key` and `doc_id`, the `item_id`, the `similarity`, and the passage's
    zero-based `first_word` and `n_words`. Ties go to the earliest passage. A passage is shorter than its
    item only if the whole document is, or if the match is truncated at a document boundary.

    The index has about 2,000 rows for a 40-word item, or 1/17 of that when `radius` is below
    `NUM_FINGERPRINT_BLOCKS`. It is broadcast in chunks of about `rows_per_pass` rows, with one pass over the
    documents per chunk, to avoid shuffling windows. Chunks over `broadcast_limit` bytes use a shuffle join.

    Texts are not truncated. Null texts, and texts or items with no words, never match.
    Null ids are reported as null, duplicate rows count once, and other columns are ignored.
    """
    hashed_items = benchmark.select("item_id", words("text").alias("words")).withColumn(
        "item", F.xxhash64("words")
    )
    unique_items = hashed_items.select("item", "words").dropDuplicates(["item"])
    vectors = _add_item_vectors(unique_items.filter(F.size("words") >= SHINGLE_WORDS))
    items = materialize_as_table(
        vectors.withColumn("width", _max_intact_window_width(min_similarity))
    )
    max_width = items.select(F.max("width")).first()[0] or min(WINDOW_WIDTHS)
    index = materialize_as_table(_build_block_index(items, max_width, radius))

    texts = documents.select(document_key().alias("key"), "doc_id", "text")
    candidate_spans = union_all(
        materialize_as_table(
            _find_candidate_spans(texts, chunk, widths, radius, broadcast_limit)
        )
        for chunk, widths in _split_index(index, rows_per_pass)
    )
    candidate_docs = size_aware_join(texts, candidate_spans, ["key"])
    matches = _find_best_passages(candidate_docs, items).filter(
        F.col("similarity") >= min_similarity
    )
    short_items = unique_items.select("item", F.size("words").alias("n_words"))
    short_items = short_items.filter(F.col("n_words").between(1, SHINGLE_WORDS - 1))
    if lengths := [
        row.n_words for row in short_items.select("n_words").distinct().collect()
    ]:
        matches = matches.unionByName(
            _find_exact_matches(texts, short_items, lengths, broadcast_limit)
        )
    contamination = size_aware_join(
        matches, hashed_items.select("item", "item_id").distinct(), ["item"]
    )
    return contamination.select(
        "key", "doc_id", "item_id", "similarity", "first_word", "n_words"
    )


def flag_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, sorted `item_ids` and highest `similarity` (0 if none)."""
    matches_by_key = matches.groupBy("key").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    keys = documents.select("doc_id", document_key().alias("key"))
    return size_aware_join(
        keys, materialize_as_table(matches_by_key), ["key"], "left"
    ).select(
        "doc_id",
        F.col("similarity").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the documents matched by `find_contamination`, leaving all columns unchanged."""
    key_col = temp_column_name()
    match_keys = materialize_as_table(
        matches.select(F.col("key").alias(key_col)).distinct()
    )
    return size_aware_join(
        documents.withColumn(key_col, document_key()),
        match_keys,
        [key_col],
        "left_anti",
    ).drop(key_col)


def _find_exact_matches(
    texts: DataFrame, items: DataFrame, lengths: list[int], broadcast_limit: int
) -> DataFrame:
    """Find the first exact hash match of each `item` in each document, for the word counts in `lengths`."""
    tokenized = texts.select("key", "doc_id", words("text").alias("words"))
    last_start = F.size("words") - F.col("n_words")
    passages = (
        tokenized.withColumn("n_words", F.explode(F.lit(lengths)))
        .withColumn(
            "first_word",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .withColumn(
            "item",
            F.xxhash64(F.slice("words", F.col("first_word") + 1, F.col("n_words"))),
        )
        .drop("words")
    )
    return (
        size_aware_join(
            passages, items, ["item", "n_words"], broadcast_limit=broadcast_limit
        )
        .groupBy("key", "doc_id", "item", "n_words")
        .agg(F.lit(1.0).alias("similarity"), F.min("first_word").alias("first_word"))
    )


def _max_intact_window_width(min_similarity: float) -> Column:
    """Return the largest width at which every passage meeting `min_similarity` has an intact item window.

    Shared shingles form consecutive runs, separated by at least `min_gap` unmatched shingles: four minus the
    length of the item's longest repeated phrase. The threshold sets a lower bound on shared shingles and an
    upper bound on unmatched ones. The longest run is shortest with either zero or the most unmatched shingles.
    """
    threshold = max(min_similarity - 10**-_DECIMALS, 0.0)
    squared_norm = F.col("squared_norm")
    min_gap = F.lit(0)
    for size in range(1, SHINGLE_WORDS):
        ngrams = _hash_shingles("words", size)
        min_gap += (F.array_distinct(ngrams) == ngrams).cast("int")
    max_shingles = F.least(
        F.size("item_shingles"), F.try_divide(squared_norm, F.lit(threshold**2))
    )
    shared = threshold * F.sqrt(max_shingles * squared_norm)
    run_length = F.least(
        threshold**2 * squared_norm,
        F.zeroifnull(F.try_divide(shared * min_gap, max_shingles - shared + min_gap)),
    )
    num_bigrams = F.ceil(run_length) + SHINGLE_WORDS - 2
    return F.greatest(
        F.lit(min(WINDOW_WIDTHS)),
        *[F.when(num_bigrams >= width, width) for width in WINDOW_WIDTHS],
    )


def _fingerprint_blocks() -> Column:
    """Split a window's fingerprint into blocks, each tagged with its block index and the window width."""
    blocks = []
    for block_idx in range(NUM_FINGERPRINT_BLOCKS):
        bits = F.shiftright("fingerprint", block_idx * _BLOCK_BITS).bitwiseAND(
            2**_BLOCK_BITS - 1
        )
        blocks.append(
            bits
            + F.shiftleft(
                F.col("width") * NUM_FINGERPRINT_BLOCKS + block_idx, _BLOCK_BITS
            )
        )
    return F.array(*blocks)


def _build_block_index(items: DataFrame, max_width: int, radius: int) -> DataFrame:
    """Build an inverted index from each `block` variant to its window's `item`, item `length` and word `offset`."""
    key = F.struct("item", F.size("words").alias("length"))
    hashed = items.withColumns({"key": key, "hashes": bigram_hashes("words")})
    windows = window_fingerprints(hashed, max_width)
    bits = [1 << bit for bit in range(_BLOCK_BITS)]
    flip_masks = [
        sum(combo)
        for count in range(radius // NUM_FINGERPRINT_BLOCKS + 1)
        for combo in combinations(bits, count)
    ]
    return (
        windows.withColumn("block", F.explode(_fingerprint_blocks()))
        .withColumn("flip", F.explode(F.lit(flip_masks)))
        .select(
            F.col("block").bitwiseXOR(F.col("flip")).alias("block"),
            F.col("fingerprint").alias("item_fingerprint"),
            "key.item",
            "key.length",
            F.col("start").alias("offset"),
            "width",
        )
    )


def _split_index(
    index: DataFrame, chunk_size: int
) -> Iterator[tuple[DataFrame, list[int]]]:
    """Split the index into chunks and yield each with its window widths. An empty index yields one chunk.

    Rows are assigned to chunks in width order, so each pass fingerprints the documents at as few widths as possible.
    """
    counts = dict(sorted(index.groupBy("width").count().collect())) or {
        min(WINDOW_WIDTHS): 1
    }
    ends = dict(zip(counts, accumulate(counts.values())))
    row_hash = F.xxhash64("item", "offset", "block")
    positions = [
        F.when(F.col("width") == width, ends[width] - F.pmod(row_hash, counts[width]))
        for width in counts
    ]
    for start in range(0, max(ends.values()), chunk_size):
        chunk = index.filter(
            F.coalesce(*positions).between(start + 1, start + chunk_size)
        ).drop("width")
        yield chunk, [
            width
            for width, end in ends.items()
            if 0 < end - start < chunk_size + counts[width]
        ]


def _find_candidate_spans(
    texts: DataFrame,
    index: DataFrame,
    widths: list[int],
    radius: int,
    broadcast_limit: int,
) -> DataFrame:
    """Find windows within `radius` of an indexed window, and collect their candidate spans per `key`.

    Each span in `stretches` is a range of possible passage start positions. It covers the item's `length` in
    words, from an `origin` that is a multiple of that length.
    """
    hashed = texts.withColumn("words", words("text")).select(
        "key", bigram_hashes("words").alias("hashes")
    )
    windows = window_fingerprints(
        hashed.withColumn("width", F.explode(F.lit(widths))), max(widths)
    )
    probes = windows.select(
        "key", "start", "fingerprint", F.explode(_fingerprint_blocks()).alias("block")
    )
    span_start = F.col("start") - F.col("start") % F.col("length")
    return (
        size_aware_join(probes, index, ["block"], broadcast_limit=broadcast_limit)
        .filter(
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
            <= radius
        )
        .withColumn(
            "origin", F.explode(F.array(span_start - F.col("length"), span_start))
        )
        .groupBy("key")
        .agg(F.collect_set(F.struct("item", "length", "origin")).alias("stretches"))
    )


def _hash_shingles(words_col: str, size: int = SHINGLE_WORDS) -> Column:
    """Hash the shingles of a word array column, preserving their order."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words_col) - size + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.xxhash64(F.slice(words_col, start, size))
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _add_item_vectors(items: DataFrame) -> DataFrame:
    """Add the ordered `item_shingles`, their `squared_weights`, and the `squared_norm` over distinct shingles.

    Shingles that occur in several items, such as question boilerplate, get a weight below 1.
    """
    shingles = items.select(
        "item", F.posexplode(_hash_shingles("words")).alias("place", "shingle")
    )
    weights = shingles.groupBy("shingle").agg(
        F.pow(1 + F.log(F.count_distinct("item")), -2).alias("square")
    )
    weighted = lookup_join(shingles, materialize_as_table(weights), ["shingle"])
    entry = F.struct("place", F.struct("shingle", "square").alias("entry"))
    vectors = weighted.groupBy("item").agg(
        F.array_sort(F.collect_list(entry))["entry"].alias("entries")
    )
    return items.join(vectors, "item").select(
        *items.columns,
        F.col("entries.shingle").alias("item_shingles"),
        F.col("entries.square").alias("squared_weights"),
        _total(F.array_distinct("entries")["square"]).alias("squared_norm"),
    )


def _expand_candidate_passages(
    candidate_docs: DataFrame, items: DataFrame
) -> DataFrame:
    """Explode candidate spans into passages, with their `shingles` and item positions (`places`, 0 if absent)."""
    start = F.col("start")
    span_start = F.col("origin")
    length = F.col("length")
    # Carry only the excerpt covering a span's passages downstream, never the document's full word array.
    tokenized = candidate_docs.select(
        "key", "doc_id", "stretches", words("text").alias("words")
    )
    excerpt_start = F.greatest(span_start, F.lit(0))
    excerpt = F.slice(
        "words", excerpt_start + 1, span_start + 2 * length - 1 - excerpt_start
    )
    excerpts = (
        tokenized.select("key", "doc_id", "words", F.inline_outer("stretches"))
        .withColumns({"excerpt": excerpt, "all_words": F.size("words")})
        .drop("words")
    )
    first_word = F.greatest(start, F.lit(0))
    n_words = F.least(start + length, "all_words") - first_word

    def slice_passage(array_col: str, offset: Column) -> Column:
        return F.slice(
            array_col,
            first_word - offset + 1,
            F.greatest(n_words - SHINGLE_WORDS + 1, F.lit(0)),
        )

    aligned_matches = F.zip_with(
        slice_passage("shingles", excerpt_start),
        slice_passage("item_shingles", start),
        lambda a, b: a == b,
    )
    return (
        size_aware_join(excerpts, items.drop("words", "width"), ["item"])
        .withColumn("shingles", _hash_shingles("excerpt"))
        .withColumn(
            "places",
            F.transform(
                "shingles", lambda shingle: F.array_position("item_shingles", shingle)
            ),
        )
        .withColumn("start", F.explode(F.sequence(span_start, span_start + length - 1)))
        .filter(
            (n_words == F.least(length, "all_words"))
            | F.array_contains(aligned_matches, True)
        )
        .withColumns(
            {
                name: slice_passage(name, excerpt_start)
                for name in ("shingles", "places")
            }
        )
        .withColumns({"first_word": first_word, "n_words": n_words})
    )


def _find_best_passages(candidate_docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return the passage with the highest cosine similarity per document and item. Unmatched shingles have weight 1."""
    dot_product = _total(
        F.transform("known", lambda pos: F.get("squared_weights", pos.cast("int") - 1))
    )
    num_unmatched = F.size(F.array_distinct("shingles")) - F.size("known")
    cosine = F.col("shared") / F.sqrt(
        (F.col("shared") + num_unmatched) * F.col("squared_norm")
    )
    sort_key = F.struct(
        (-F.round(cosine, _DECIMALS)).alias("cost"), "first_word", "n_words"
    )
    return (
        _expand_candidate_passages(candidate_docs, items)
        .withColumn("known", F.array_remove(F.array_distinct("places"), 0))
        .withColumn("shared", dot_product)
        .groupBy("key", "doc_id", "item")
        .agg(F.min(sort_key).alias("best"))
        .select(
            "key", "doc_id", "item", F.abs("best.cost").alias("similarity"), "best.*"
        )
        .drop("cost")
    )
