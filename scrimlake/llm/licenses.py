"""Detect the license of every file in a directory tree using only built-in DataFrame functions.

Notices are extracted from each text and matched to templates by TF-IDF cosine similarity. Vectors
are stored as one row per term, so only shared terms are compared. A file without its own notice
inherits from the license files in its nearest ancestor directory. Texts are read once, only their
notices are shuffled, and notices shared by many files are deduplicated before scoring.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrimlake.llm.corpus import let, sanitized_text
from scrimlake.llm.license_templates import STANDARD_TEMPLATES
from scrimlake.operators.joins import broadcast_if_small, join_skewed
from scrimlake.sources.storage import materialize

MIN_COSINE = 0.7
# Reported for a license file that matches no template.
UNRECOGNIZED = "NOASSERTION"

# Qualifiers that distinguish license files in one directory, as in LICENSE.BSD or MIT-LICENSE.
_LICENSE_FAMILY_PATTERN = "(apache|bsd|cc|isc|mit|mpl|[al]?gpl|lesser|lib)"
_LICENSE_FILE_PATTERN = (
    rf"(?i)(^|/)({_LICENSE_FAMILY_PATTERN}[-_])?((un)?licen[sc]e|copying)"
    rf"(-\w+|[_.]{_LICENSE_FAMILY_PATTERN}|[_.]?v?[0-9]+)*+(\.(txt|md|rst))?$"
)
# Lowercase keywords that mark a line as part of a license notice.
_LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights",
    "permission",
    "distribut",
    "warrant",
    "domain",
)
_MAX_KEYWORD_LINE_GAP = 3
# The possessive quantifier stops Java's regex engine from recursing on every dot in a long number.
_TERM_PATTERN = r"\p{L}+|\p{N}+(?:\.\p{N}+)*+"


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = STANDARD_TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Detect the license of each file (`doc_id`, `path`, `text`) using (license, text) templates.

    Returns one row per input row with `doc_id`, `path`, `license`, the match's `cosine` similarity
    and its `origin`: 'notice', 'license_file', 'inherited', or 'none' if the license is null. For
    inherited licenses, `inherited_from` holds the source directory, such as '/' or '/docs/api'.

    A notice is a line, paragraph or group of nearby lines containing license keywords, anywhere in
    a text of any length, or an entire license file. The match with the largest dot product is
    selected for each file, with ties broken by license name. Multiple licenses in one directory are
    joined with ' AND '. An unrecognized license file still overrides those in parent directories.

    A null or empty text has no notice, and a null path has no directory. Null IDs and duplicate
    rows are preserved, and empty input produces empty output. Other columns are ignored.
    """
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    license_file_text = F.when(is_license_file, F.lower(sanitized_text()))
    notices = F.array_compact(
        F.array_append(_extract_notices(F.lower(sanitized_text())), license_file_text)
    )
    notices_df = materialize(
        files_df.select(
            "doc_id",
            "path",
            _directory_segments(F.col("path")).alias("directory"),
            is_license_file.alias("is_license_file"),
            F.array_distinct(notices).alias("notices"),
        ).withColumn(
            "digest", F.when(F.size("notices") > 0, F.sha2(F.to_json("notices"), 256))
        )
    )
    distinct_notices_df = (
        notices_df.select("digest", "notices").filter("digest IS NOT NULL").distinct()
    )
    matches_df = _find_best_matches(distinct_notices_df, templates, min_cosine)
    declared_df = materialize(
        join_skewed(notices_df.drop("notices"), matches_df, ["digest"], "left")
        .withColumn(
            "own", F.coalesce("license", F.when(F.col("is_license_file"), UNRECOGNIZED))
        )
        .drop("digest", "license")
    )
    return join_skewed(
        declared_df, _resolve_inherited_licenses(declared_df), ["directory"], "left"
    ).selectExpr(
        "doc_id",
        "path",
        "coalesce(own, above.license) AS license",
        "if(own IS NULL, above.cosine, cosine) AS cosine",
        """CASE WHEN is_license_file THEN 'license_file'
                WHEN own IS NOT NULL THEN 'notice'
                WHEN above IS NOT NULL THEN 'inherited'
                ELSE 'none' END AS origin""",
        "if(own IS NULL, '/' || array_join(above.ancestor, '/'), NULL) AS inherited_from",
    )


def _extract_notices(text: Column) -> Column:
    """Extract lines, paragraphs and groups of nearby lines with license keywords from lowercase text."""

    def has_keyword(passage: Column) -> Column:
        return F.greatest(*(passage.contains(keyword) for keyword in _LICENSE_KEYWORDS))

    def group_keyword_lines(lines: Column) -> Column:
        line_numbers = F.transform(
            lines, lambda line, index: F.when(has_keyword(line), index + 1)
        )
        return let(
            F.array_compact(line_numbers),
            lambda numbers: _merge_nearby_lines(lines, numbers),
        )

    def extract_passages(text: Column) -> Column:
        lines = F.split(text, "\n")
        paragraphs = F.split(text, r"\n[^\p{L}\p{N}\n]*\n")
        candidates = F.concat(
            F.filter(F.concat(lines, paragraphs), has_keyword),
            let(lines, group_keyword_lines),
        )
        return F.when(has_keyword(text), candidates).otherwise(F.array())

    return let(text, extract_passages)


def _merge_nearby_lines(lines: Column, line_numbers: Column) -> Column:
    """Group nearby line numbers and return the text from the first to the last line of each group."""

    def find_boundaries(step: int) -> Column:
        def is_boundary(line_number: Column, index: Column) -> Column:
            distance = F.abs(F.get(line_numbers, index + step) - line_number)
            return F.coalesce(distance > _MAX_KEYWORD_LINE_GAP + 1, F.lit(True))

        return F.filter(line_numbers, is_boundary)

    def join_lines(first: Column, last: Column) -> Column:
        return F.array_join(F.slice(lines, first, last - first + 1), "\n")

    return F.zip_with(find_boundaries(-1), find_boundaries(1), join_lines)


def _directory_segments(path: Column) -> Column:
    """Split a file's parent path into an array of directory names."""
    return F.array_remove(F.split(F.regexp_replace(path, "(^|/)[^/]*$", ""), "/"), "")


def _term_frequencies(passages_df: DataFrame, *key_cols: str) -> DataFrame:
    """Compute the log-scaled term frequency `tf` for each passage and `term`."""
    terms = F.explode(
        F.regexp_extract_all(F.lower("passage"), F.lit(_TERM_PATTERN), 0)
    ).alias("term")
    grouped_terms = passages_df.select(*key_cols, terms).groupBy(*key_cols, "term")
    return grouped_terms.agg((1 + F.log(F.count("*"))).alias("tf"))


def _idf(doc_frequency: Column, num_templates: int) -> Column:
    return 1 + F.log((1 + num_templates) / (1 + doc_frequency))


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index mapping each template `term` to its `idf` and per-template weights."""
    pairs = F.lit([list(pair) for pair in templates]).cast("array<array<string>>")
    templates_df = spark.range(1).select(F.posexplode(pairs).alias("template", "pair"))
    passages_df = templates_df.selectExpr(
        "template", "pair[0] AS license", "pair[1] AS passage"
    )
    return (
        _term_frequencies(passages_df, "template", "license")
        .withColumn(
            "idf", _idf(F.count("*").over(Window.partitionBy("term")), len(templates))
        )
        .withColumn("weight", F.expr("tf * idf"))
        .withColumn(
            "norm", F.expr("sqrt(sum(weight * weight) OVER (PARTITION BY template))")
        )
        .groupBy("term", "idf")
        .agg(
            F.collect_list(F.struct("template", "license", "weight", "norm")).alias(
                "postings"
            )
        )
    )


def _find_best_matches(
    notices_df: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return the best `license` and its `cosine` for each `digest` whose notices match a template."""
    index_df = broadcast_if_small(
        materialize(_build_template_index(notices_df.sparkSession, templates))
    )
    passages_df = notices_df.select(
        "digest", F.posexplode("notices").alias("notice", "passage")
    )
    # Out-of-vocabulary terms get the maximum IDF and contribute only to the notice's vector norm.
    notice_weight = F.col("tf") * F.coalesce("idf", _idf(F.lit(0), len(templates)))
    terms_df = _term_frequencies(passages_df, "digest", "notice").join(
        index_df, "term", "left"
    )
    # The list collected per notice is bounded by the size of the template vocabulary.
    shared_term = F.when(
        F.col("postings").isNotNull(), F.struct(notice_weight.alias("own"), "postings")
    )
    vectors_df = terms_df.groupBy("digest", "notice").agg(
        F.sqrt(F.sum(notice_weight**2)).alias("length"),
        F.collect_list(shared_term).alias("shared"),
    )
    similarities_df = (
        vectors_df.select("digest", "notice", "length", F.inline("shared"))
        .select("digest", "notice", "length", "own", F.inline("postings"))
        .groupBy("digest", "notice", "length", "template", "license", "norm")
        .agg(F.expr("round(sum(own * weight), 9) AS product"))
        .withColumn("cosine", F.expr("round(product / (length * norm), 6)"))
        .filter(F.col("cosine") >= min_cosine)
    )
    best_by_cosine = F.expr(
        "min(struct(-cosine AS distance, license, cosine, product)) AS match"
    )
    best_by_dot_product = F.expr(
        "min_by(match, struct(-match.product, match.license)) AS match"
    )
    return (
        similarities_df.groupBy("digest", "notice")
        .agg(best_by_cosine)
        .groupBy("digest")
        .agg(best_by_dot_product)
        .select("digest", "match.license", "match.cosine")
    )


def _resolve_inherited_licenses(declared_df: DataFrame) -> DataFrame:
    """Resolve each `directory`'s license (`above`) from the nearest license files at or above it."""
    directory_licenses_df = (
        declared_df.filter("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(
            F.array_join(F.sort_array(F.collect_set("own")), " AND ").alias("license"),
            F.min("cosine").alias("cosine"),
        )
    )
    depths = F.sequence(F.lit(0), F.size("directory"))
    ancestors = F.explode(
        F.transform(depths, lambda depth: F.slice("directory", 1, depth))
    )
    ancestors_df = (
        declared_df.select("directory").distinct().withColumn("ancestor", ancestors)
    )
    nearest_ancestor = F.max_by(
        F.struct("ancestor", "license", "cosine"), F.size("ancestor")
    )
    joined_df = join_skewed(ancestors_df, directory_licenses_df, ["ancestor"])
    return joined_df.groupBy("directory").agg(nearest_ancestor.alias("above"))
