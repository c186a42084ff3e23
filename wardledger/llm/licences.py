"""Detect each file's licence from its own notice or the nearest ancestor licence file.

Passages are matched to templates by the cosine similarity of their sparse TF-IDF vectors, computed
with a join on terms. Passages are deduplicated, so each is scored once however many files contain
it. Files without a notice inherit a licence by joining their ancestor directories to the
directories that contain licence files. Runs entirely in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, log1p, sqrt

from wardledger.llm.licence_templates import ALL_RIGHTS_RESERVED, standard_templates
from wardledger.operators.skew import lookup_join
from wardledger.session import materialize, spool

# The SPDX value for a licence file whose terms aren't recognised.
UNRECOGNISED = "NOASSERTION"

# A passage is a candidate notice only if it contains one of these keywords.
_LICENCE_KEYWORD_PATTERN = (
    r"r'licen[cs]|rights\s+reserved|public\s+domain|permission|redistribut'"
)
_LICENCE_FILE_PATTERN = r"r'(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w-]+(\.\d+)?)?(\.(txt|md|rst|lesser))?$'"
_PASSAGE_DELIMITERS = {
    "line": r"\n|[.!?]\s",
    "sentence": r"(?<!\bv)[.!?]\s",
    "paragraph": r"\n[^\p{L}\p{N}\n]*+\n",
}
# Stem words to their first six characters, and normalise versions such as 2.0 to 2.
_TERMS_SQL = r"""transform(
    regexp_extract_all(replace(passage, 'licenc', 'licens'), r'(\p{L}+|\d+(?:\.[1-9])?)(?:\.0)?'),
    word -> left(word, 6))"""
_BEST_MATCH_SQL = (
    f"max_by(found, struct(found.licence != '{ALL_RIGHTS_RESERVED}', found)) AS found"
)


def _extract_notices(files: DataFrame) -> DataFrame:
    """Extract the lines, sentences and paragraphs with a licence keyword from anywhere in a file.

    For licence files, the full text is also a candidate passage.
    """
    splits_sql = ", ".join(
        f"split(text, r'{pattern}')" for pattern in _PASSAGE_DELIMITERS.values()
    )
    candidates_sql = f"concat({splits_sql}, if(is_licence_file, array(text), array()))"
    passages_sql = f"array_distinct(filter({candidates_sql}, piece -> piece RLIKE {_LICENCE_KEYWORD_PATTERN}))"
    segments_sql = r"filter(split(regexp_extract(path, '(?s)^(.*)/'), '/'), step -> step NOT IN ('', '.'))"
    return files.selectExpr(
        "doc_id",
        "path",
        f"array_join(transform({segments_sql}, step -> step || '/'), '') AS directory",
        f"path RLIKE {_LICENCE_FILE_PATTERN} AS is_licence_file",
        "lower(text) AS text",
    ).selectExpr(
        "* EXCEPT (text)",
        "monotonically_increasing_id() AS row_id",
        f"if(text RLIKE {_LICENCE_KEYWORD_PATTERN}, {passages_sql}, array()) AS passages",
    )


def _term_frequencies(passages: DataFrame, *key_cols: str) -> DataFrame:
    terms = passages.selectExpr(*key_cols, f"explode({_TERMS_SQL}) AS term")
    return terms.groupBy(*key_cols, "term").agg(expr("1 + ln(count(*)) AS tf"))


def _normalised_tfidf_vectors(tf: DataFrame, idf: DataFrame, key_col: str) -> DataFrame:
    """Add an L2-normalised TF-IDF ``weight``. Unseen terms get the IDF of a term in all licences."""
    weight = expr("tf * coalesce(idf, ln(2))")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(key_col)))
    return lookup_join(tf, idf, ["term"], "left").withColumn("weight", weight / norm)


def match_passages(
    passages: DataFrame, templates: DataFrame, threshold: float
) -> DataFrame:
    """Return the best template's cosine similarity and licence per ``passage_id``, as ``found``.

    IDF is computed over licences rather than templates, since the goal is to distinguish licences.
    """
    templates = templates.filter("licence IS NOT NULL").selectExpr(
        "licence", "xxhash64(licence, text) AS template_id", "lower(text) AS passage"
    )
    template_tf = materialize(
        _term_frequencies(templates.distinct(), "licence", "template_id")
    )
    n_licences = template_tf.select("licence").distinct().count()
    idf = materialize(
        template_tf.groupBy("term").agg(
            log1p(n_licences / count_distinct("licence")).alias("idf")
        )
    )
    template_vectors = _normalised_tfidf_vectors(template_tf, idf, "template_id")
    template_vectors = materialize(
        template_vectors.selectExpr(
            "licence", "template_id", "term", "weight AS wanted"
        )
    )

    passage_vectors = _normalised_tfidf_vectors(
        _term_frequencies(passages, "passage_id"), idf, "passage_id"
    )
    # The norm over known terms is an upper bound on cosine similarity, so prune before the join.
    upper_bound = sqrt(
        F.sum(expr("weight * weight")).over(Window.partitionBy("passage_id"))
    )
    passage_vectors = passage_vectors.filter("idf IS NOT NULL").withColumn(
        "reach", F.round(upper_bound, 9)
    )
    return (
        lookup_join(
            passage_vectors.filter(col("reach") >= threshold),
            template_vectors,
            ["term"],
        )
        .groupBy("passage_id", "licence", "template_id")
        .agg(expr("round(sum(weight * wanted), 9) AS cosine"))
        .filter(col("cosine") >= threshold)
        .groupBy("passage_id")
        .agg(expr("max(struct(cosine, licence)) AS found"))
    )


def _nearest_licence_files(files: DataFrame) -> DataFrame:
    """Return the match of the nearest licence file at or above each ``directory``, as ``above``."""
    directory_licences = (
        files.filter("is_licence_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(expr("max(struct(found, path)) AS above"))
    )
    segments_sql = "regexp_extract_all(directory, '[^/]+/', 0)"
    ancestors_sql = (
        "transform(sequence(0, size(steps)), n -> array_join(slice(steps, 1, n), ''))"
    )
    directory_ancestors = (
        files.filter("directory IS NOT NULL")
        .select("directory")
        .distinct()
        .withColumn("steps", expr(segments_sql))
        .selectExpr("directory", f"explode({ancestors_sql}) AS ancestor")
    )
    return (
        lookup_join(directory_ancestors, materialize(directory_licences), ["ancestor"])
        .groupBy("directory")
        .agg(expr("max_by(above, length(ancestor)) AS above"))
    )


def scan_licences(
    files: DataFrame, templates: DataFrame | None = None, threshold: float = 0.8
) -> DataFrame:
    """Detect the licence of each row of ``files`` (``doc_id``, ``path``, ``text``).

    ``templates`` has ``licence`` and ``text`` columns, and a match requires a cosine similarity of
    at least ``threshold``. Returns ``doc_id``, ``path``, ``licence``, ``cosine``, ``origin``
    (``own``, ``inherited`` or ``none``) and ``stated_in``, the path of the file that declares the
    licence. An unmatched licence file yields ``NOASSERTION`` and overrides those in parent
    directories.

    Null or empty texts have no notice, and long texts are never truncated. Rows with a null path do
    not inherit a licence. Ties are broken by licence and then path, both descending. Every row gets
    a result, even with a null or duplicate id or path. Other columns are ignored, and empty input
    returns no rows.
    """
    if templates is None:
        templates = standard_templates(files.sparkSession)
    notices = spool(_extract_notices(files), "notices")
    file_passages = notices.selectExpr("row_id", "explode(passages) AS passage")
    file_passages = file_passages.withColumn(
        "passage_id", expr("unhex(sha2(passage, 256))")
    )
    distinct_passages = file_passages.select("passage_id", "passage").dropDuplicates(
        ["passage_id"]
    )
    matches = materialize(match_passages(distinct_passages, templates, threshold))
    matches_by_file = lookup_join(
        file_passages.drop("passage"), matches, ["passage_id"]
    ).groupBy("row_id")
    scanned = notices.drop("passages").join(
        materialize(matches_by_file.agg(expr(_BEST_MATCH_SQL))), "row_id", "left"
    )

    inherited_licences = materialize(_nearest_licence_files(scanned))
    has_own_licence_sql = "found IS NOT NULL OR is_licence_file"
    return (
        lookup_join(scanned, inherited_licences, ["directory"], "left")
        .withColumn(
            "basis", expr(f"if({has_own_licence_sql}, struct(found, path), above)")
        )
        .selectExpr(
            "doc_id",
            "path",
            f"if(basis IS NULL, null, coalesce(basis.found.licence, '{UNRECOGNISED}')) AS licence",
            "basis.found.cosine AS cosine",
            f"if({has_own_licence_sql}, 'own', if(basis IS NULL, 'none', 'inherited')) AS origin",
            "basis.path AS stated_in",
        )
    )
