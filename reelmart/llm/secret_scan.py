"""Detect credentials with broad regexes, then filter out false positives with a random forest.

Uses only built-in Spark functions and the DataFrame-based Spark ML API.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.documents import document_key
from reelmart.llm.workspace import keeps_only_result, unique_column_name
from reelmart.operators.frames import create_literal_df
from reelmart.sources.scratch import materialize

MAX_TRAINING_ROWS = 20_000
MIN_WORD_LENGTH = 3
MAX_WORD_LENGTH = 12
CONTEXT_CHARS = 40
NUM_TREES = 40
TREE_DEPTH = 10
MASK = "<SECRET>"

# A candidate is a private key, a URL password, an assigned value or a long token. Possessive
# quantifiers prevent backtracking, so a text of any length is scanned in a single pass.
_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"
_URL_USER = r"://[^\s:/@]{1,64}+:"
_URL_PASSWORD = rf"{_URL_USER}[^\s/@]{{3,}}+(?=@)"
_VALUE_PREFIX = r""">?+[ \t]{0,8}+["']?+"""
_ASSIGNMENT = rf"[:=]{_VALUE_PREFIX}"
_VALUE = r"""(?!//)[^\s"',;]{6,}+"""
# Any value except a URL whose password is matched as a separate candidate.
_PLAIN_VALUE = rf"(?![\w+.-]{{1,32}}+{_URL_PASSWORD}){_VALUE}"
_TOKEN_CHAR = r"[A-Za-z0-9+/_-]"
# A long identifier looks like a token, so an "=" followed by a value is not consumed as padding.
_PADDING = rf"""(?:=(?!["']?+{_PLAIN_VALUE})){{0,2}}+"""
CANDIDATE_PATTERN = "|".join(
    [
        _PRIVATE_KEY,
        _URL_PASSWORD,
        _ASSIGNMENT + _VALUE,
        # The previous match may have consumed the assignment operator, as in `env: NAME="value"`.
        rf"""(?=[> \t"'])(?<=[:=]){_VALUE_PREFIX}{_PLAIN_VALUE}""",
        rf"(?<!{_TOKEN_CHAR}){_TOKEN_CHAR}{{20,}}+(?:\.{_TOKEN_CHAR}{{10,}}+){{0,2}}+{_PADDING}",
    ]
)
_MATCH_PREFIX = rf"\A(?:{_URL_USER}|[:=]?+{_VALUE_PREFIX})"

# Publicly documented prefixes of access keys and tokens.
_KEY_PREFIXES = (
    r"\A(AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abp]-|[sr]k_live_|eyJ|-----)"
)
_SECRET_WORDS = "passw|pwd|secret|token|key|auth|credential|bearer"
_NON_SECRET_WORDS = (
    "commit|hash|checksum|digest|sha[0-9]|md5|uuid|[_ ]id|etag|integrity|version"
)
_PLACEHOLDER_WORDS = "example|sample|dummy|fake|placeholder|your|change_?me|x{4}"
_SAMPLE_PATHS = "test|fixture|mock|example|sample|docs?/|readme|lock"
_CONFIG_PATHS = "config|settings|secret|deploy|[.](env|ini|ya?ml|properties|pem)"
# Words common in identifiers and placeholders that may be missing from a prose corpus.
CODE_WORDS = """
    access account admin api change client config default env example factory file get handler here
    insert key manager name password path request response secret service set string test token
    user value your
""".split()

# A small word list, or a DataFrame of any size as returned by `corpus_dictionary`.
Dictionary = Sequence[str] | DataFrame


@dataclass(frozen=True)
class SecretModel:
    """A random forest and its training dictionary. Without a forest, every candidate scores 1."""

    dictionary: Dictionary
    forest: RandomForestClassificationModel | None

    def score(self, candidates_df: DataFrame) -> DataFrame:
        """Add a `score` column with the probability that each candidate is a secret."""
        if self.forest is None:
            return candidates_df.withColumn("score", F.lit(1.0))
        row = F.struct(*candidates_df.drop("score").columns).alias("row")
        predictions_df = self.forest.transform(
            _build_feature_vectors(candidates_df, self.dictionary, row)
        )
        return predictions_df.select(
            "row.*", vector_to_array("probability")[1].alias("score")
        )


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Return the `find_candidates` rows that the model classifies as secrets, with their `score`."""
    return model.score(find_candidates(docs, path_column)).where(
        F.col("score") >= min_score
    )


def mask_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each value detected by `find_secrets` with "<SECRET>" in the `text` column.

    All rows and other columns are preserved, and null text stays null.
    """
    temp_name = unique_column_name(docs, "found")
    findings = F.col(temp_name)
    findings_key = F.struct("document", "path").alias("key")
    prediction = F.struct("start", (F.col("score") >= min_score).alias("is_secret"))
    flagged_docs_df = (
        model.score(_find_keyed_candidates(docs, path_column))
        .groupBy(findings_key)
        .agg(F.sort_array(F.collect_list(prediction))["is_secret"].alias("is_secret"))
        .where(F.array_contains("is_secret", True))
        .select(F.struct("*").alias(temp_name))
    )

    def mask_match(match: Column, is_secret: Column) -> Column:
        return F.when(
            is_secret, F.concat(_extract_match_prefix(match), F.lit(MASK))
        ).otherwise(match)

    matches, gaps = _split_on_candidates(F.col("text"))
    matches = F.zip_with(matches, findings.is_secret, mask_match)
    parts = F.zip_with(gaps, matches, lambda gap, match: F.concat_ws("", gap, match))
    masked_text = F.when(findings.isNull(), F.col("text")).otherwise(
        F.array_join(parts, "")
    )
    join_key = F.struct(
        document_key().alias("document"), F.col(path_column).alias("path")
    )
    joined_df = docs.join(
        materialize(flagged_docs_df), join_key == findings.key, "left"
    )
    return joined_df.withColumn("text", masked_text).drop(temp_name)


def find_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Find all non-overlapping secret candidates in the full text of each document.

    Returns `doc_id`, `path`, `start` and `end` (code points, end exclusive), the `value`, and the
    `before` and `after` context, which may include other candidates. Null and empty texts produce
    no rows, and duplicate input rows are deduplicated.
    """
    candidates_df = _find_keyed_candidates(docs, path_column)
    return candidates_df.select(
        "document.doc_id", *candidates_df.drop("document").columns
    )


@keeps_only_result
def _find_keyed_candidates(docs: DataFrame, path_column: str) -> DataFrame:
    full_matches, gaps = _split_on_candidates(F.col("text"))
    split_df = docs.where(F.col("text").rlike(CANDIDATE_PATTERN)).select(
        document_key().alias("document"),
        F.col(path_column).alias("path"),
        full_matches.alias("match"),
        gaps.alias("gap"),
    )
    next_gaps = F.slice("gap", 2, F.size("match")).alias("next_gap")
    prefix = _extract_match_prefix(F.col("match"))
    context_width = F.lit(CONTEXT_CHARS)
    matches_df = (
        split_df.select(
            "document", "path", F.posexplode(F.arrays_zip("match", "gap", next_gaps))
        )
        .select("document", "path", "pos", "col.*")
        .where(F.col("match").isNotNull())
        .select(
            "document",
            "path",
            "pos",
            (F.length("gap") + F.length("match")).alias("advance"),
            F.substr("match", F.length(prefix) + 1).alias("value"),
            F.right(F.concat("gap", prefix), context_width).alias("before"),
            F.left("next_gap", context_width).alias("after"),
            F.right(F.concat("gap", "match"), context_width).alias("tail"),
            F.left(F.concat("match", "next_gap"), context_width).alias("head"),
        )
        .distinct()
    )
    match_window = Window.partitionBy("document", "path").orderBy("pos")
    # Matches are never empty, so CONTEXT_CHARS neighbouring rows always cover the context width.
    preceding_tails = F.collect_list("tail").over(
        match_window.rowsBetween(-CONTEXT_CHARS, -1)
    )
    following_heads = F.collect_list("head").over(
        match_window.rowsBetween(1, CONTEXT_CHARS)
    )
    candidates_df = matches_df.withColumns(
        {
            "end": F.sum("advance").over(match_window),
            "before": F.right(
                F.concat_ws("", preceding_tails, "before"), context_width
            ),
            "after": F.left(F.concat_ws("", "after", following_heads), context_width),
        }
    )
    start = (F.col("end") - F.length("value")).alias("start")
    return candidates_df.select(
        "document", "path", start, "end", "value", "before", "after"
    )


@keeps_only_result
def corpus_dictionary(docs: DataFrame) -> DataFrame:
    """Return each distinct lowercase `word` of 3 to 12 letters in the corpus, plus `CODE_WORDS`."""
    pattern = F.lit(rf"\b[a-z]{{{MIN_WORD_LENGTH},{MAX_WORD_LENGTH}}}+\b")
    words_df = docs.select(
        F.explode(F.regexp_extract_all("text", pattern, 0)).alias("word")
    )
    code_words_df = create_literal_df(
        docs.sparkSession, [(word,) for word in CODE_WORDS], "word string"
    )
    return words_df.union(code_words_df).distinct()


def train_secret_model(
    findings_df: DataFrame,
    dictionary: Dictionary,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> SecretModel:
    """Train on labelled candidates with columns `value`, `before`, `after`, `path` and `is_secret`.

    Uses a seeded sample of at most `max_training_rows` and ignores unlabelled rows. The model has
    no forest unless the sample contains both a secret and a false positive.
    """
    labelled_df = findings_df.select("value", "before", "after", "path", "is_secret")
    labelled_df = labelled_df.where(F.col("is_secret").isNotNull())
    sample_df = labelled_df.orderBy(
        F.xxhash64(F.lit(seed), *labelled_df.columns)
    ).limit(max_training_rows)
    sample_df = materialize(sample_df)
    if sample_df.select("is_secret").distinct().count() < 2:
        return SecretModel(dictionary, None)
    label = F.col("is_secret").cast("double").alias("label")
    training_df = _build_feature_vectors(sample_df, dictionary, label)
    classifier = RandomForestClassifier(
        numTrees=NUM_TREES, maxDepth=TREE_DEPTH, seed=seed
    )
    return SecretModel(dictionary, classifier.fit(materialize(training_df)))


def candidate_features(dictionary: Dictionary) -> dict[str, Column]:
    """Return the classifier's feature expressions, keyed by name.

    A word list is matched with an inline regex. A DataFrame dictionary requires the input rows to
    come from `with_covered_letters`.
    """
    value, before, after, path = (
        F.coalesce(name, F.lit("")) for name in ("value", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str, text: Column = value) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) / length

    def contains_keyword(text: Column, keywords: str) -> Column:
        return text.rlike(f"(?i){keywords}")

    if isinstance(dictionary, DataFrame):
        coverage = F.col("covered_letters") / length
    else:
        coverage = match_ratio(
            _longest_word_pattern(sorted(dictionary)), F.lower(value)
        )
    return {
        "length": F.length(value),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "symbols": match_ratio("[^A-Za-z0-9]"),
        "letter_digit_transitions": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_transitions": match_ratio(
            "[A-Za-z0-9](?=[^A-Za-z0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
        ),
        "repeated_characters": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": coverage,
        "has_key_prefix": value.rlike(_KEY_PREFIXES),
        "in_sample_path": contains_keyword(path, _SAMPLE_PATHS),
        "in_settings_path": contains_keyword(path, _CONFIG_PATHS),
        "is_assigned": before.rlike(rf"{_ASSIGNMENT}\z"),
        "is_in_url": before.rlike(rf"{_URL_USER}\z"),
        "after_secret_word": contains_keyword(before, _SECRET_WORDS),
        "after_harmless_word": contains_keyword(before, _NON_SECRET_WORDS),
        "near_sample_word": contains_keyword(
            F.concat(before, value, after), _PLACEHOLDER_WORDS
        ),
    }


def with_covered_letters(candidates_df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add `covered_letters`, the number of letters in each `value` covered by dictionary words.

    Values are scanned left to right using case-insensitive, greedy longest-match lookup.
    """
    join_key = unique_column_name(candidates_df, "digest")
    digest = F.sha2("value", 256)
    lookahead_pattern = F.lit(rf"(?s)(?=([a-z]{{0,{MAX_WORD_LENGTH}}}+)).")
    word_length = F.explode(
        F.sequence(F.lit(MIN_WORD_LENGTH), F.length("letters"))
    ).alias("size")
    substrings_df = (
        candidates_df.select(digest.alias(join_key), F.lower("value").alias("value"))
        .distinct()
        .select(
            join_key,
            F.posexplode(F.regexp_extract_all("value", lookahead_pattern)).alias(
                "start", "letters"
            ),
        )
        .where(F.length("letters") >= MIN_WORD_LENGTH)
        .select("*", word_length)
        .select(join_key, "start", "size", F.left("letters", "size").alias("word"))
    )

    def accumulate_coverage(acc: Column, word: Column) -> Column:
        end = word["start"] + word["size"]
        letter_count = acc["letters"] + word["size"]
        updated_acc = F.struct(end.alias("end"), letter_count.alias("letters"))
        return F.when(word["start"] >= acc["end"], updated_acc).otherwise(acc)

    initial_acc = F.struct(F.lit(0).alias("end"), F.lit(0).alias("letters"))
    word_spans = F.sort_array(F.collect_list(F.struct("start", "size")))
    coverage_df = materialize(
        substrings_df.join(dictionary, "word", "left_semi")
        .groupBy(join_key, "start")
        .agg(F.max("size").alias("size"))
        .groupBy(join_key)
        .agg(
            F.aggregate(word_spans, initial_acc, accumulate_coverage)["letters"].alias(
                "covered_letters"
            )
        )
    )
    joined_df = (
        candidates_df.withColumn(join_key, digest)
        .join(coverage_df, join_key, "left")
        .drop(join_key)
    )
    return joined_df.withColumn("covered_letters", F.zeroifnull("covered_letters"))


def _split_on_candidates(text: Column) -> tuple[Column, Column]:
    """Return the `CANDIDATE_PATTERN` matches and the text before, between and after them."""
    return F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0), F.split(
        text, F.lit(CANDIDATE_PATTERN)
    )


def _extract_match_prefix(match: Column) -> Column:
    """Return the part of a match that precedes its value."""
    return F.regexp_extract(match, _MATCH_PREFIX, 0)


def _build_feature_vectors(
    candidates_df: DataFrame, dictionary: Dictionary, passthrough_col: Column
) -> DataFrame:
    """Return `passthrough_col` and the `features` vector for each candidate."""
    if isinstance(dictionary, DataFrame):
        candidates_df = with_covered_letters(candidates_df, dictionary)
    feature_cols = (
        feature.cast("double") for feature in candidate_features(dictionary).values()
    )
    return candidates_df.select(
        passthrough_col, array_to_vector(F.array(*feature_cols)).alias("features")
    )


def _longest_word_pattern(words: Sequence[str]) -> str:
    """Build a longest-match regex from sorted alphabetic words, nested as a trie for speed."""
    branches = [
        letter + _longest_word_pattern([word[1:] for word in group])
        for letter, group in groupby(filter(None, words), key=lambda word: word[0])
    ]
    return f"(?:{'|'.join(branches)}){'?' if '' in words else ''}" if branches else ""
