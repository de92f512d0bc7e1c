"""Line-level near-duplicate removal based on the Jaccard similarity of word sets.

This is an exact set-similarity join following Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008), implemented with Spark built-in functions:

1. Hash each line's words and deduplicate identical lines, keeping the first occurrence.
2. Count word frequencies in the remaining lines and sort each line's words from rare to common.
3. Similar sets must share a word in their prefixes (their rarest words). Self-join on those words
   and prune candidate pairs with length, positional and parity bitmap filters.
4. Verify the Jaccard similarity of the remaining pairs using the actual words.

The filters produce no false negatives. Exact duplicates are identified by two 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.documents import document_key
from reelmart.llm.words import distinct_word_hashes, distinct_words
from reelmart.llm.workspace import (
    frugal_settings,
    keeps_only_result,
    unique_column_name,
)
from reelmart.operators.skew import (
    build_hot_key_predicate,
    salt_column,
    salted_join,
    salt_join_inputs,
)
from reelmart.operators.windows import with_row_number
from reelmart.sources.scratch import materialize

# Number of hash slots for word counts, which bounds the table sent to every task. Collisions
# overestimate word frequencies, which adds candidate pairs but does not affect the result.
COUNT_SLOTS = 1 << 20
SLOTS_PER_BLOCK = 1 << 10
# The first batch compares a line with this many of the earliest lines for each prefix token.
FIRST_PARTNERS = 8
PARTNER_GROWTH = 32
# Spark generates code for plain expressions but interprets lambdas, so unroll this many keys.
COMPILED_KEYS = 64
# Size Spark's first-level (fast) aggregation hash map to fit every slot.
COUNT_SETTINGS = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(
        COUNT_SLOTS.bit_length() - 1
    )
}
# Intermediate tables hold mostly high-cardinality hashes, so dictionary encoding does not pay off.
TABLE_SETTINGS = {"parquet.enable.dictionary": "false"}

_PARITIES = ["even_parity", "odd_parity"]
_FILTERED_ON = [*_PARITIES, "line", "size"]


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, report_as: str | None = "removed_lines"
) -> DataFrame:
    """Remove the lines flagged by `find_similar_lines` and list their numbers in `report_as`.

    All rows and other columns are preserved. Null text stays null, and text with every line
    removed becomes an empty string.
    """
    match_col = unique_column_name(docs, "found")
    match = F.col(match_col)
    duplicates = find_similar_lines(docs, threshold).select(
        F.struct("*").alias(match_col)
    )
    lines = _split_lines(F.col("text"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), match.removed_lines
    )
    deduplicated_text = F.array_join(_elements_at(lines, retained_indices), "\n")
    columns = {
        "text": F.when(match.isNull(), F.col("text")).otherwise(deduplicated_text)
    }
    if report_as:
        columns[report_as] = F.coalesce(
            match.removed_lines, F.array().cast("array<int>")
        )
    joined = docs.join(
        duplicates.hint("shuffle_hash"), document_key() == match.document, "left"
    )
    return joined.withColumns(columns).drop(match_col)


@keeps_only_result
def find_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find lines whose word set has a Jaccard similarity >= `threshold` with an earlier line.

    Returns `document` (`doc_id` and `text_hash`) and `removed_lines` (0-based line numbers) for
    each affected document. Lines are split on line feeds and ordered by `doc_id`, nulls first,
    then by line number. An earlier line counts as a match even if it is also removed. Lines with
    no words never match. Rows with the same id and text are treated as one document; rows that
    share only the id are ordered by text hash.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_similarity = _SimilarityThreshold(
        *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    docs = docs.select(document_key().alias("document"), "text")
    hashed_lines = _hash_and_deduplicate_lines(docs)
    with frugal_settings(docs.sparkSession, TABLE_SETTINGS):
        with frugal_settings(docs.sparkSession, COUNT_SETTINGS):
            signatures = materialize(
                _build_line_signatures(hashed_lines, min_similarity)
            )
        near_duplicates = _find_near_duplicates(docs, signatures, min_similarity)
    exact_duplicates = signatures.where("is_copy").select("place")
    return (
        exact_duplicates.unionByName(near_duplicates)
        .groupBy(F.col("place.document").alias("document"))
        .agg(F.sort_array(F.collect_set("place.number")).alias("removed_lines"))
    )


@dataclass(frozen=True)
class _SimilarityThreshold:
    """A Jaccard threshold stored as the integer ratio `shared` / `total`, with derived filters."""

    shared: int
    total: int

    def prefix_length(self, size: Column) -> Column:
        """Return one more than the maximum number of a set's words that a similar set can lack."""
        return (F.floor(size * (self.total - self.shared) / self.total) + 1).cast("int")

    def is_met(self, overlap: Column, combined_size: Column) -> Column:
        return (
            overlap.cast("long") * (self.shared + self.total)
            >= combined_size * self.shared
        )

    def may_be_met(self) -> Column:
        """Build the candidate filter for two lines, `own` and `other`, that share a prefix token."""
        size = F.col("own.size")
        other_size = F.col("other.size")
        combined_size = size + other_size
        remaining_words = F.least(
            size - F.col("own.position"), other_size - F.col("other.position")
        )
        even_diff, odd_diff = (
            F.col(f"own.{name}").bitwiseXOR(F.col(f"other.{name}"))
            for name in _PARITIES
        )
        # Each differing parity bit implies at least one word that appears in only one of the lines.
        min_symmetric_diff = F.bit_count(even_diff) + F.bit_count(odd_diff)
        return (
            self.is_met(
                F.shiftright(combined_size - min_symmetric_diff, 1), combined_size
            )
            & self.is_met(F.least(size, other_size), combined_size)
            & self.is_met(remaining_words, combined_size)
        )


def _hash_and_deduplicate_lines(docs: DataFrame) -> DataFrame:
    """Return the location (`place`), word `hashes` and `is_copy` flag of each non-blank line.

    Exact duplicates get an empty `hashes` array. Hot lines are salted to avoid skew and
    deduplicated per salt; the similarity join later matches the first occurrences across salts.
    """
    lines = docs.select(
        "document", F.posexplode(_split_lines(F.col("text"))).alias("number", "content")
    )
    lines = lines.where(F.col("content") != "").select(
        F.struct("document", "number").alias("place"),
        F.xxhash64("content").alias("digest"),
        distinct_word_hashes(F.col("content")).alias("hashes"),
    )
    is_hot = build_hot_key_predicate(lines, ["digest"])
    salt_cols = [] if is_hot is None else [salt_column(lines, "place", is_hot)]
    dedup_window = Window.partitionBy(
        "digest", F.xxhash64("hashes"), *salt_cols
    ).orderBy("place")
    is_duplicate = F.col("before").isNotNull()
    hashes = F.when(is_duplicate, F.array()).otherwise(F.col("hashes"))
    return (
        lines.withColumn("before", F.lag("place").over(dedup_window))
        # Duplicate input rows are the same document, so keep each `place` only once.
        .where(
            (F.size("hashes") > 0) & ~F.col("place").eqNullSafe(F.col("before"))
        ).select("place", is_duplicate.alias("is_copy"), hashes.alias("hashes"))
    )


def _estimate_word_frequencies(lines: DataFrame) -> Column:
    """Return an array of log-scaled line counts per word hash slot, capped at 127.

    As a scalar subquery, the array takes one byte per slot. A literal would be written out in
    every string representation of the query plan, and the application retains those strings.
    """
    blocks = lines.sparkSession.range(0, COUNT_SLOTS, SLOTS_PER_BLOCK)
    all_slots = blocks.select(F.sequence("id", F.col("id") + SLOTS_PER_BLOCK - 1))
    # Union before exploding, because a union copies every row that passes through it.
    word_hashes = (
        lines.select("hashes")
        .union(all_slots)
        .select(F.explode("hashes").alias("hash"))
    )
    log_frequency = F.least(F.floor(3 * F.log2("count")), F.lit(127))
    packed_by_slot = F.sort_array(F.collect_list(F.col("slot") * 128 + log_frequency))
    log_frequencies = F.transform(
        packed_by_slot, lambda packed: (packed % 128).cast("tinyint")
    )
    return (
        word_hashes.groupBy(_hash_slot(F.col("hash")).alias("slot"))
        .count()
        .groupBy(F.floor(F.col("slot") / SLOTS_PER_BLOCK).alias("block"))
        .agg(log_frequencies.alias("levels"))
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("block", "levels")))["levels"]
            )
        )
        .scalar()
    )


def _build_line_signatures(
    lines: DataFrame, min_similarity: _SimilarityThreshold
) -> DataFrame:
    """Build each line's signature for candidate filtering. Exact duplicates get an empty prefix.

    The word counts and signatures reuse the same shuffle of `lines`, so a stored table is
    tokenized only once. For a cached DataFrame, Spark runs that shuffle twice.
    """

    def frequency_sort_key(word_hash: Column) -> Column:
        # Spark sorts numeric arrays much faster when the elements are non-nullable.
        log_frequency = F.coalesce(
            F.get("commonness", _hash_slot(word_hash)).cast("long"), F.lit(0)
        )
        return F.shiftleft(log_frequency, 56).bitwiseOR(
            F.shiftrightunsigned(word_hash, 8)
        )

    size = F.size("keys").cast("long")
    prefix = F.slice("keys", 1, min_similarity.prefix_length(size))
    return (
        # Lambdas cannot contain subqueries. This column is used once, so it is never copied per row.
        lines.withColumn("commonness", _estimate_word_frequencies(lines))
        .select(
            "place",
            "is_copy",
            F.sort_array(F.transform("hashes", frequency_sort_key)).alias("keys"),
        )
        .select(
            *(
                _parity_bitmap(low_bit).alias(name)
                for low_bit, name in enumerate(_PARITIES)
            ),
            F.monotonically_increasing_id().alias("line"),
            size.alias("size"),
            F.transform(prefix, lambda key: F.hash(key)).alias("prefix"),
            "place",
            "is_copy",
        )
    )


def _parity_bitmap(low_bit: int) -> Column:
    """Build a bitmap by toggling one bit for each of a line's `keys` that ends in `low_bit`."""

    def bit_mask_sql(key: str) -> str:
        return f"shiftleft(({key} & 1) ^ {1 - low_bit}, hash({key}))"

    terms = [
        f"coalesce({bit_mask_sql(f'get(keys, {i})')}, 0L)" for i in range(COMPILED_KEYS)
    ]
    remaining_keys = f"slice(keys, {COMPILED_KEYS + 1}, size(keys))"
    terms.append(
        f"aggregate({remaining_keys}, 0L, (bits, key) -> bits ^ {bit_mask_sql('key')})"
    )
    # Explicit casts save the analyzer from resolving the types one term at a time.
    return F.expr(" ^ ".join(f"cast({term} as long)" for term in terms))


def _find_near_duplicates(
    docs: DataFrame, signatures: DataFrame, min_similarity: _SimilarityThreshold
) -> DataFrame:
    """Return the `place` of each line similar to an earlier one, excluding exact duplicates.

    One match is enough, so each line is compared with the earlier lines that share a token in
    batches of increasing size, earliest first, until it matches or runs out of candidates. A large
    cluster of near-duplicates is thus resolved in the first batch without an all-pairs comparison.
    """
    line_locations = signatures.where(~F.col("is_copy")).select("line", "place")
    postings = materialize(
        _get_candidate_postings(signatures, min_similarity).join(line_locations, "line")
    )
    if postings.isEmpty():
        return postings.select("place")
    contents = materialize(_fetch_line_contents(docs, postings))
    is_hot = build_hot_key_predicate(postings, ["token"])
    ranked = materialize(_rank_postings(postings, is_hot).drop("place"))

    matched = contents.select("place").limit(0)
    pending = ranked.where(F.col("rank") > 1)
    last_checked_rank, batch_end = 0, FIRST_PARTNERS
    while not pending.isEmpty():
        batch = ranked.where(F.col("rank").between(last_checked_rank + 1, batch_end))
        salted_pending, salted_batch, join_keys = salt_join_inputs(
            pending, batch, ["token"], "line", is_hot
        )
        candidate_pairs = materialize(
            salted_pending.alias("own")
            .join(salted_batch.alias("other"), join_keys)
            .where(
                (F.col("other.rank") < F.col("own.rank")) & min_similarity.may_be_met()
            )
            .select("own.line", F.col("other.line").alias("other_line"))
            .distinct()
        )
        verified = materialize(
            _verify_candidate_pairs(candidate_pairs, contents, min_similarity)
        )
        matched = matched.unionByName(verified.select("place"))
        last_checked_rank = batch_end
        batch_end = batch_end * PARTNER_GROWTH
        pending = pending.where(F.col("rank") > last_checked_rank + 1).join(
            verified, "line", "left_anti"
        )
        pending = materialize(pending)
    return matched


def _rank_postings(postings: DataFrame, is_hot: Column | None) -> DataFrame:
    """Rank each token's postings, earliest first. Only hot tokens are split across partitions."""
    order_cols = ["place", "position"]
    rank = (
        F.row_number()
        .over(Window.partitionBy("token").orderBy(*order_cols))
        .cast("long")
    )
    if is_hot is None:
        return postings.withColumn("rank", rank)
    hot_postings = with_row_number(
        postings.where(is_hot), "rank", order_cols, ["token"]
    )
    return postings.where(~is_hot).withColumn("rank", rank).unionByName(hot_postings)


def _get_candidate_postings(
    signatures: DataFrame, min_similarity: _SimilarityThreshold
) -> DataFrame:
    """Return one row per line and prefix token for which another line passes the filters.

    Few lines have a candidate, which keeps later stages small. To avoid skew, postings for hot
    tokens bypass this check and are all retained.
    """
    postings = signatures.select(
        *_FILTERED_ON, F.posexplode("prefix").alias("position", "token")
    )
    is_hot = build_hot_key_predicate(postings, ["token"])
    is_hot = F.lit(False) if is_hot is None else is_hot
    # Stored column order and identical null filters let both join sides reuse a single shuffle.
    non_hot = postings.where(~is_hot).where(
        " and ".join(f"{c} is not null" for c in _FILTERED_ON)
    )
    is_candidate = (
        (F.col("own.token") == F.col("other.token"))
        & min_similarity.may_be_met()
        & (F.col("own.line") != F.col("other.line"))
    )
    candidates = non_hot.alias("own").join(
        non_hot.alias("other"), is_candidate, "left_semi"
    )
    return candidates.unionByName(postings.where(is_hot))


def _fetch_line_contents(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Re-read the given lines from `docs` and return distinct `line`, `place`, `content` rows."""
    lines_by_document = (
        lines.select("line", "place")
        .distinct()
        .groupBy(F.col("place.document").alias("document"))
        .agg(F.collect_list(F.struct("line", "place")).alias("wanted"))
    )
    contents = _elements_at(
        _split_lines(F.col("text")), F.col("wanted.place.number")
    ).alias("content")
    return (
        docs.join(lines_by_document.hint("shuffle_hash"), "document")
        .select(F.inline(F.arrays_zip("wanted", contents)))
        .select("wanted.*", "content")
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, contents: DataFrame, min_similarity: _SimilarityThreshold
) -> DataFrame:
    """Return the `line` and `place` of each line that meets the threshold in at least one pair.

    Lines are shuffled as text, which is cheaper than word arrays. The semi join short-circuits
    on a line's first match.
    """
    other_contents = contents.select("line", "content").toDF(
        "other_line", "other_content"
    )
    candidates = salted_join(pairs, other_contents, ["other_line"], "line")
    words, other_words = (
        distinct_words(F.col(name)) for name in ("content", "other_content")
    )

    def meets_threshold(pair: Column) -> Column:
        overlap = F.size(F.array_intersect(pair.own, pair.other))
        return min_similarity.is_met(
            overlap, F.size(pair.own).cast("long") + F.size(pair.other)
        )

    # Bind the word arrays to a lambda variable so that each line is tokenized only once.
    word_sets = F.array(F.struct(words.alias("own"), other_words.alias("other")))
    is_match = (F.col("own.line") == F.col("pair.line")) & F.exists(
        word_sets, meets_threshold
    )
    matched = contents.alias("own").join(
        candidates.alias("pair"), is_match, "left_semi"
    )
    return matched.select("line", "place")


def _hash_slot(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(COUNT_SLOTS - 1).cast("int")


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _elements_at(items: Column, indices: Column) -> Column:
    """Return the elements at `indices`. The outer `transform` ensures `items` is evaluated once."""
    return F.transform(
        F.array(items), lambda arr: F.transform(indices, lambda i: arr[i])
    )[0]
