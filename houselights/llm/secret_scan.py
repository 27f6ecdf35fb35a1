"""Secret detection in text, with a random forest to filter out false positives.

High-recall regexes extract candidates: every assigned value of six or more characters, every PEM
key body, and every long token that is not a plain word. Most candidates are digests, identifiers or
placeholders. The forest separates them from secrets using length, character transitions, dictionary
coverage, the path and nearby keywords.

Scanning runs as per-row Spark expressions, without a shuffle.
"""

from dataclasses import dataclass
from functools import lru_cache

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    inline_outer,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from houselights.functions.arrays import let, prefix_scan
from houselights.llm import trees
from houselights.llm.expressions import (
    count_chars,
    split_with_matches,
    literal_rows,
    located,
    with_context,
)
from houselights.llm.starter_examples import DICTIONARY, secret_examples

# Possessive quantifiers and the lookbehind keep matching linear, even inside a very long token.
_TOKEN = "A-Za-z0-9+/_-"
_ASSIGNED = r"""(?<=[=:]|[=:][ "']|[=:] ["'])(?!//)[!#$%*+./\w^~-]{6,}+"""
_NOT_PLAIN_WORD = rf"(?=[0-9+/_-]*+[A-Za-z])(?=[{_TOKEN}][a-z-]*+[A-Z0-9+/_])"
# Don't start a token at the "r" or "n" of an escaped line break after a PEM header.
_LONG_TOKEN_START = rf"(?<![{_TOKEN}])(?=[{_TOKEN}]{{16}})(?<!-----\\|-----\\r\\)"
_LONG_TOKEN = (
    rf"{_LONG_TOKEN_START}{_NOT_PLAIN_WORD}[{_TOKEN}]++(?:\.[{_TOKEN}]{{16,}}+)*+"
)

# Match everything between a key's BEGIN and END lines, or the base64 lines of a truncated key.
# Line breaks are escaped when the key is inside a string literal.
_BREAK = r"(?:\s|\\[rn])"
_BASE64 = "[A-Za-z0-9+/=]"
_CLOSED_BODY = rf"(?:{_BREAK}*+(?!-----)\S)++(?={_BREAK}*+-----END )"
_OPEN_BODY = rf"(?:{_BREAK}*+{_BASE64}{{16,}}+)++(?:\r?\n{_BASE64}++$)?"
_KEY_BODY = f"-----BEGIN [A-Z0-9 ]++-----{_BREAK}*+({_CLOSED_BODY}|{_OPEN_BODY})"

# An assigned value ends at its closing quote or the next whitespace.
_VALUE_PREFIX = r"(?<=[=:])(?!=)>?+\h*+"
_IN_QUOTES = "|".join(
    rf"(?<={quote})(?:[^{quote}\\\n]|\\.){{6,}}+(?={quote})" for quote in "\"'"
)
_QUOTED = rf"""{_VALUE_PREFIX}["']({_IN_QUOTES})"""
_UNQUOTED = rf"""://[^\s"']*+|{_VALUE_PREFIX}(?!["'])(\S{{6,}}+)"""

# A value such as a URL or connection string can contain nested values.
_FIELD = (
    rf"""://[^\s/"']*+|{_VALUE_PREFIX}["']?+((?:(?![&;,?][\w.-]++=)[^\s"'=:]){{6,}}+)"""
)
_URL_PASSWORD = r"""://[^\s:/"']*+:([^\s/"']{6,})(?=@)"""

# Each pattern scans the full text independently, so one pattern's match can't hide another's. Each
# ends with a single capture group for the value. A match without that group just skips a URL.
_TOKENS = f"((?:{_ASSIGNED}|{_LONG_TOKEN})={{0,2}}+)"
_PATTERNS = (_TOKENS, _KEY_BODY, _QUOTED, _UNQUOTED, _FIELD, _URL_PASSWORD)

# Key prefixes used by well-known services.
_ISSUER_PREFIX = (
    "^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|[sr]k_live_|sk-|xox[abprs]-|eyJ)"
)

_CHAR_CLASSES = ("0-9", "A-Z", "._", " ", r"()\[\]{}<>,")

_KEYWORD_SUFFIX = r"[\W_]*(?:(?:is|was|value|key)[\W_]+)?\z"
_PRECEDING_KEYWORDS = (
    f"(?:key|token|secret|bearer|credential)s?{_KEYWORD_SUFFIX}"
    rf"|private key(?: block)?-----{_BREAK}*\z",
    rf"(?:passw(?:or)?d|pwd){_KEYWORD_SUFFIX}|://[^\s:/]+:\z",
    rf"(?:sha\d*|md5|hash|checksum|digest|integrity|commit|revision|etag|id|public){_KEYWORD_SUFFIX}",
    r"""[=:]>?\h*["']?\z""",
)
_PLACEHOLDER_KEYWORDS = r"(?<![.@])\b(?:example|sample|dummy|fake|placeholder)\b"
_PATH_PARTS = (
    r"(?<![a-z])(?:test|spec|fixture|example|sample|doc|mock)s?(?![a-z])",
    r"\.env|config|settings|deploy|credentials",
    r"[.-]lock|\.sum|\.min\.|vendor/",
)


@dataclass(frozen=True)
class SecretModel:
    """A random forest, stored as a SQL expression for the fraction of trees predicting a secret."""

    forest: str


def _find_pattern_matches(text: Column, pattern: str) -> Column:
    def to_candidate(match: Column, value: Column) -> Column:
        start = (match["end"] - F.length(value)).alias("start")
        end_offsets = [match[name].alias(name) for name in ("end", "byte_end")]
        return struct(value.alias("value"), start, *end_offsets)

    values = regexp_extract_all(text, lit(pattern), 1)
    return coalesce(
        zip_with(let(split_with_matches(text, pattern), located), values, to_candidate),
        array(),
    )


def _find_candidates(text: Column) -> Column:
    # Sort-based deduplication is O(n log n), whereas array_distinct compares all pairs.
    def deduplicate(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda candidate, i: ~candidate.eqNullSafe(get(ordered, i - 1))
        )

    candidates = concat(
        *[_find_pattern_matches(text, pattern) for pattern in _PATTERNS]
    )
    candidates = F.filter(candidates, lambda candidate: candidate["value"] != "")
    return with_context(text, let(sort_array(candidates), deduplicate))


def _drop_nested_findings(findings: Column) -> Column:
    """Keep one finding per start offset, and drop findings nested inside a secret.

    At each offset, prefer the longest secret and fall back to the longest finding.
    """

    def with_rank(finding: Column) -> Column:
        rank = array(
            finding["start"], (~finding["is_secret"]).cast("int"), -finding["end"]
        )
        return struct(rank.alias("rank"), finding.alias("found"))

    def drop_covered(ordered: Column, running_max_end: Column) -> Column:
        def should_keep(finding: Column, i: Column) -> Column:
            is_first = get(ordered, i - 1)["start"] < finding["start"]
            return (i == 0) | (
                is_first & (get(running_max_end, i - 1) < finding["end"])
            )

        return F.filter(ordered, should_keep)

    def select_findings(ordered: Column) -> Column:
        secret_ends = transform(
            ordered, lambda finding: finding["end"] * finding["is_secret"].cast("int")
        )
        return let(
            prefix_scan(secret_ends, greatest),
            lambda running_max_end: drop_covered(ordered, running_max_end),
        )

    return let(sort_array(transform(findings, with_rank))["found"], select_findings)


def _extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    length = greatest(F.length(value), lit(1))
    before, after, path = (
        lower(coalesce(text, lit(""))) for text in (before, after, path)
    )
    class_runs = regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))
    codes = transform(split(value, ""), lambda char: F.ascii(char))

    def count_sequential_pairs(codes: Column) -> Column:
        return size(
            F.filter(codes, lambda code, i: F.abs(get(codes, i + 1) - code) <= 1)
        )

    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    features = [
        length,
        class_runs / length,
        let(codes, count_sequential_pairs) / length,
        size(array_distinct(codes)),
        *[count_chars(value, char_class) / length for char_class in _CHAR_CLASSES],
        1 - F.length(regexp_replace(lower(value), dictionary_pattern, "")) / length,
        value.rlike(_ISSUER_PREFIX),
        *[path.rlike(pattern) for pattern in _PATH_PARTS],
        *[before.rlike(pattern) for pattern in _PRECEDING_KEYWORDS],
        concat_ws(" ", before, after).rlike(_PLACEHOLDER_KEYWORDS),
    ]
    return array(*[feature.cast("double") for feature in features])


def train_secret_model(
    findings: DataFrame,
    n_trees: int = 30,
    max_depth: int = 9,
    max_examples: int = 50_000,
) -> SecretModel:
    """Train a random forest on up to `max_examples` labelled findings, sampled by hash.

    `findings` needs the ``value``, ``before``, ``after`` and ``path`` columns from
    :func:`explode_findings`, plus a reviewed ``is_secret`` label. Rows with a null value or label
    are ignored, and the remaining rows must include both classes.
    """
    input_cols = [col(name) for name in ("value", "before", "after", "path")]
    examples = findings.dropna(subset=["value", "is_secret"]).select(
        _extract_features(*input_cols).alias("features"),
        col("is_secret").cast("double").alias("label"),
        xxhash64(*input_cols).alias("draw"),
    )
    sample = trees.sample_training_examples(examples, max_examples)
    forest = RandomForestClassifier(
        featuresCol="vector",
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.5",
        minInstancesPerNode=2,
        seed=0,
    ).fit(sample)
    return SecretModel(
        f"{trees.ensemble_sql(forest.trees, forest.treeWeights)} / {n_trees}"
    )


@lru_cache(maxsize=1)
def starter_model(spark: SparkSession) -> SecretModel:
    """Train and cache a default model on the built-in examples, for teams without labelled data."""
    schema = "text string, path string, start int, is_secret boolean"
    examples = literal_rows(spark, secret_examples(), schema).withColumnRenamed(
        "start", "planted"
    )
    findings = examples.select(
        "path", "planted", "is_secret", inline(_find_candidates(col("text")))
    )
    covers_labelled_offset = expr("start <= planted AND planted < end")
    return train_secret_model(
        findings.withColumn("is_secret", col("is_secret") & covers_labelled_offset)
    )


def scan_secrets(
    documents: DataFrame,
    model: SecretModel | None = None,
    min_score: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Scan each row for secrets and return its ``doc_id``, ``path`` and ``findings`` in text order.

    A finding has a ``value``, ``start`` and ``end`` offsets (zero-based code points, end
    exclusive), ``before`` and ``after`` context, a ``score``, and ``is_secret``, which is true if
    the score is at least `min_score`. `path_col` holds the text's origin: a file path, URL or
    source name.

    A multiline key body is a single finding. Candidates nested inside a secret are dropped. For
    candidates with the same start offset, the longest secret is kept, or else the longest candidate.

    Null and empty texts have no findings, and a null path provides no signal. Texts are never
    truncated. Duplicate rows and null ids pass through, other columns are ignored, and empty input
    produces empty output.
    """
    model = model or starter_model(documents.sparkSession)
    path = (col(path_col) if path_col else lit(None)).cast("string")

    def with_features(candidate: Column) -> Column:
        features = _extract_features(
            candidate["value"], candidate["before"], candidate["after"], col("path")
        )
        return candidate.withField("features", features)

    def classify(candidate: Column) -> Column:
        classified = candidate.withField("is_secret", candidate["score"] >= min_score)
        return classified.dropFields("features", "byte_end")

    findings = _drop_nested_findings(
        transform(trees.with_scores("candidates", model.forest), classify)
    )
    return (
        documents.select(id_col, path, text_col)
        .toDF("doc_id", "path", "text")
        .withColumn(
            "candidates", transform(_find_candidates(col("text")), with_features)
        )
        .select("doc_id", "path", findings.alias("findings"))
    )


def explode_findings(scan_results: DataFrame) -> DataFrame:
    """Explode :func:`scan_secrets` output to one row per finding, for review and training."""
    return scan_results.select("doc_id", "path", inline_outer("findings")).dropna(
        subset="value"
    )
