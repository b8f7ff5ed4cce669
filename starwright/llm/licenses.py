"""Licence detection using only built-in Spark functions.

Headers and licence files are matched to templates by cosine similarity of sparse unigram and bigram TF-IDF vectors.
Files that do not declare a licence inherit it from the nearest ancestor directory with a licence file.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.llm.corpus import array_literal, doc_id, text_or_empty
from starwright.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from starwright.operators.joins import lookup_join
from starwright.sources.scratch import materialize

UNRECOGNISED = "NOASSERTION"

# Stems of legal terms. Any line that contains one is a candidate header line.
_LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "released under",
    "creative commons",
    "warrant",
    "distribut",
    "permi",
    "software",
    "liab",
    "damages",
    "conditions",
    "merchantab",
)

_LICENSE_FILE_PATTERN = r"(?i)(^|/)(un)?(licen[cs]e|copying)([-_][^/.]+|[-.]\d+)*(\.(txt|md|rst|lesser|lib|apache|bsd|mit))?$"
_COPYRIGHT_HOLDER_PATTERN = r"(?m)copyright[ \t]+(\(c\)|©|\d{4}).*?(?=all rights reserved|licen[cs]ed under|released under|$)"
_WORD_PATTERN = r"\p{L}+|\p{N}+(?:\.\p{N}+)?"


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Detect the licence of each (``doc_id``, ``path``, ``text``) row. ``templates`` holds (licence, text) pairs.

    Returns ``doc_id``, ``path``, ``license``, ``similarity``, ``license_path`` (the file that declares the licence),
    ``all_licenses`` and ``evidence``: ``header``, ``license_file``, ``inherited``, or ``none`` with null licences.
    Paths must be slash-separated and start with the repository.

    A header is any run of lines with legal or template keywords, regardless of position or text length. Licence files
    are also matched in full and by paragraph. A licence file with no match reaching ``min_similarity`` is
    ``NOASSERTION`` and still overrides ancestor licences. Multiple matches in a file or directory are ranked with
    licence grants ahead of "all rights reserved", then by similarity, then by name. Null or empty text declares no
    licence, and null paths are excluded from inheritance. Null ids and duplicate rows are preserved.

    Filter on ``all_licenses`` to exclude a licence. It contains ``license`` plus the licences granted by the file's
    other headers or, if inherited, those of every licence file in the directory it inherits from.
    """
    if not templates:
        raise ValueError("At least one template is needed.")
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    ).alias("is_license_file")
    lowercased_df = files_df.select(
        doc_id(), "path", is_license_file, F.lower(text_or_empty()).alias("text")
    )
    passages_df = materialize(
        lowercased_df.withColumn(
            "passages", _extract_passages(F.col("text"), _build_keywords(templates))
        ).drop("text")
    )
    # Licence texts are heavily duplicated, so deduplicate by content hash before scoring.
    hashed_df = passages_df.withColumn("wording", F.unhex(F.md5(F.to_json("passages"))))
    matches_df = materialize(
        _find_best_matches(
            hashed_df.select("wording", "passages").distinct(),
            templates,
            min_similarity,
        )
    )

    declared_license = F.coalesce(
        "license", F.when(F.col("is_license_file"), UNRECOGNISED)
    )
    all_licenses = F.sort_array(
        F.array_union(F.array(declared_license), F.coalesce("grants", F.array()))
    )
    declared_df = lookup_join(
        hashed_df.drop("passages"), matches_df, "wording", "left"
    ).select(
        "doc_id",
        "path",
        "is_license_file",
        declared_license.alias("license"),
        "similarity",
        F.when(declared_license.isNotNull(), all_licenses).alias("all_licenses"),
        F.expr(
            "left(path, length(path) - length(substring_index(path, '/', -1))) AS directory"
        ),
    )
    declared_df = materialize(declared_df)
    evidence = (
        F.when(F.col("is_license_file"), "license_file")
        .when(F.col("license").isNotNull(), "header")
        .when(F.col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    license_match = F.when(
        F.col("license").isNotNull(), _license_match_struct()
    ).otherwise(F.col("inherited"))
    resolved_df = lookup_join(
        declared_df, _resolve_inherited_licenses(declared_df), "directory", "left"
    )
    return resolved_df.withColumn("finding", license_match).select(
        "doc_id", "path", "finding.*", evidence.alias("evidence")
    )


def _build_keywords(templates: Sequence[tuple[str, str]]) -> Column:
    """Return the base keywords plus the longest bigram of each template line that no keyword matches yet."""
    keywords = list(_LICENSE_KEYWORDS)
    for line in (
        line.strip()
        for _, template_text in templates
        for line in template_text.lower().splitlines()
    ):
        if line and not any(keyword in line for keyword in keywords):
            keywords.append(
                max(map(" ".join, pairwise(line.split(" "))), key=len, default=line)
            )
    return array_literal(keywords, "string")


def _extract_passages(text: Column, keywords: Column) -> Column:
    """Extract (``passage``, ``is_header``) structs to match. A header ends after three lines without a keyword."""

    def has_keyword(part: Column) -> Column:
        return F.exists(keywords, lambda keyword: part.contains(keyword))

    def to_passage_structs(parts: Column, is_header: bool) -> Column:
        trimmed = F.array_distinct(
            F.array_remove(
                F.transform(parts, lambda part: F.btrim(part, F.lit("\n"))), ""
            )
        )
        return F.transform(
            trimmed,
            lambda part: F.struct(
                part.alias("passage"), F.lit(is_header).alias("is_header")
            ),
        )

    legal_lines = F.transform(
        F.split(text, "\n"), lambda line: F.when(has_keyword(line), line).otherwise("")
    )
    headers = F.when(
        has_keyword(text), F.split(F.array_join(legal_lines, "\n"), "\n{4,}")
    ).otherwise(F.array())
    file_passages = F.when(
        F.col("is_license_file"), F.array_append(F.split(text, r"\n\s*\n"), text)
    ).otherwise(F.array())
    return F.concat(
        to_passage_structs(headers, True), to_passage_structs(file_passages, False)
    )


def _term_frequencies(passages_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the log-scaled ``frequency`` of each unigram and bigram per ``passage``, ignoring copyright holders."""
    normalized = F.replace(
        F.regexp_replace("passage", _COPYRIGHT_HOLDER_PATTERN, " "),
        F.lit("licenc"),
        F.lit("licens"),
    )
    tokenized_df = passages_df.select(
        *keys, F.regexp_extract_all(normalized, F.lit(_WORD_PATTERN), 0).alias("words")
    )
    bigrams_sql = "array_compact(transform(words, (word, place) -> word || ' ' || get(words, place + 1)))"
    terms_df = tokenized_df.selectExpr(
        *keys, f"explode(concat(words, {bigrams_sql})) AS term"
    )
    return terms_df.groupBy(*keys, "term").agg(
        (1 + F.log(F.count("*"))).alias("frequency")
    )


def _normalized_weight(*keys: str) -> Column:
    weight = F.col("frequency") * F.col("rarity")
    return weight / F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index with each term's inverse document frequency (``rarity``) and weight per template."""
    licenses, template_texts = (
        array_literal(column, "string") for column in zip(*templates)
    )
    templates_df = spark.range(1, numPartitions=1).select(
        F.posexplode(template_texts).alias("template", "passage")
    )
    passages_df = templates_df.withColumns(
        {"license": licenses[F.col("template")], "passage": F.lower("passage")}
    )
    idf = 1 + F.log(
        (1 + len(templates)) / (1 + F.count("*").over(Window.partitionBy("term")))
    )
    terms_df = _term_frequencies(passages_df, "template", "license").withColumn(
        "rarity", idf
    )
    postings = F.collect_list(F.struct("template", "license", "template_weight")).alias(
        "postings"
    )
    return (
        terms_df.withColumn("template_weight", _normalized_weight("template"))
        .groupBy("term", "rarity")
        .agg(postings)
    )


def _find_best_matches(
    distinct_df: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    index_df = materialize(_build_template_index(distinct_df.sparkSession, templates))
    keys = ("wording", "number", "is_header")
    passages_df = distinct_df.select(
        "wording", F.posexplode("passages").alias("number", "part")
    ).select("*", "part.*")
    terms_df = lookup_join(
        materialize(_term_frequencies(passages_df, *keys)), index_df, "term", "left"
    )
    vectors_df = terms_df.fillna({"rarity": 1 + math.log(1 + len(templates))})
    weights_df = vectors_df.withColumn("weight", _normalized_weight(*keys)).select(
        "*", F.inline("postings")
    )
    cosine_similarity = F.round(
        F.sum(F.col("weight") * F.col("template_weight")), 6
    ).alias("similarity")
    scores_df = weights_df.groupBy(*keys, "template", "license").agg(cosine_similarity)
    best_match = F.min_by(F.struct("license", "similarity"), _license_sort_key()).alias(
        "best"
    )
    matches_df = (
        scores_df.filter(F.col("similarity") >= min_similarity)
        .groupBy(*keys)
        .agg(best_match)
        .select(*keys, "best.*")
    )
    header_licenses = F.collect_set(
        F.when(
            F.col("is_header") & (F.col("license") != RIGHTS_RESERVED), F.col("license")
        )
    )
    return (
        matches_df.groupBy("wording")
        .agg(best_match, header_licenses.alias("grants"))
        .select("wording", "best.*", "grants")
    )


def _license_sort_key() -> Column:
    license_id = F.col("license")
    return F.struct(
        license_id == UNRECOGNISED,
        license_id == RIGHTS_RESERVED,
        -F.col("similarity"),
        license_id,
    )


def _license_match_struct() -> Column:
    return F.struct(
        "license", "similarity", F.col("path").alias("license_path"), "all_licenses"
    )


def _resolve_inherited_licenses(declared_df: DataFrame) -> DataFrame:
    """Return the match from the nearest licence file in or above each directory. Directory paths end in a slash."""
    best_match = F.min_by(
        _license_match_struct(), F.struct(_license_sort_key(), "path")
    )
    directory_match = best_match.withField(
        "all_licenses", F.sort_array(F.collect_set("listed"))
    ).alias("granted")
    license_files_df = declared_df.filter("is_license_file").withColumn(
        "listed", F.explode("all_licenses")
    )
    dir_licenses_df = license_files_df.groupBy(
        F.col("directory").alias("ancestor")
    ).agg(directory_match)
    directories_df = (
        declared_df.filter("directory IS NOT NULL").select("directory").distinct()
    )
    prefixes_sql = "transform(split(directory, '/'), (_, up) -> if(up = 0, '', substring_index(directory, '/', up) || '/'))"
    ancestors_df = materialize(
        directories_df.selectExpr("directory", f"explode({prefixes_sql}) AS ancestor")
    )
    nearest_match = F.max_by("granted", F.length("ancestor")).alias("inherited")
    return (
        lookup_join(ancestors_df, materialize(dir_licenses_df), "ancestor")
        .groupBy("directory")
        .agg(nearest_match)
    )
