"""License detection for every file in a directory tree.

Notices are matched to templates by the cosine similarity of sparse TF-IDF vectors. A file without
its own notice inherits from the license file in the nearest enclosing directory. Only built-in
Spark expressions are used.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    exists,
    explode,
    expr,
    get,
    greatest,
    lit,
    log,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from tierlake.llm.corpus import stored, sanitized_text
from tierlake.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from tierlake.operators.joins import join_dimension
from tierlake.plans.lineage import keeping_only_result
from tierlake.sources.tables import create_small_dataframe

# Substrings that suggest a license notice, regardless of the templates in use.
_LEGAL_WORDS = (
    "licen",
    "rights",
    "permission",
    "redistribut",
    "public domain",
    "released under",
)
_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w-]+)?(\.(txt|md|rst|lesser))?$"
)
# Lines without a letter or digit, such as blank comment lines, separate paragraphs.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*\n"
_COPYRIGHT_PATTERN = r"copyright\s*(\(c\)|©|[0-9]{4})[^\n.]*"
_WORD_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"
# Similarities are rounded, so a value this far below the threshold may still meet it.
_ROUNDING_TOLERANCE = 1e-6


def scan_licenses(
    files: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Detect the ``license`` and its origin for each row of ``doc_id``, ``path`` and ``text``.

    ``origin`` is ``license_file`` or ``header`` for a file's own notice, otherwise ``inherited`` or
    ``none``. ``license_path`` is the file containing the notice, and ``similarity`` is its cosine
    similarity to the closest of ``templates``, given as ``(license_id, text)`` pairs. Grants rank
    above "all rights reserved"; ties are broken by higher similarity, then license id and path.

    Notices are detected anywhere in a text of any length. Null or empty texts have no notice, and
    files with a null path inherit nothing. Duplicate rows and rows with a null id are kept. Rows
    with the same id and path share their best match.
    """
    path = col("path").cast("string")
    files = files.select(
        struct("doc_id", path.alias("path")).alias("file"), sanitized_text()
    )
    templates = list(templates or standard_templates())
    file_licenses = _detect_file_licenses(files, templates, min_similarity)

    file_directories = files.select("file", _directory_parts().alias("directory"))
    directory_licenses = stored(
        file_licenses.filter(_is_license_file())
        .groupBy(_directory_parts().alias("ancestor"))
        .agg(F.min("own").alias("declared"))
    )
    ancestors_expr = (
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    directories = file_directories.select("directory").dropna().distinct()
    ancestors = stored(
        directories.withColumn("ancestor", explode(expr(ancestors_expr)))
    )
    inherited_licenses = stored(
        join_dimension(ancestors, directory_licenses, ["ancestor"], "inner")
        .groupBy("directory")
        .agg(max_by("declared", size("ancestor")).alias("inherited"))
    )

    resolved_match = coalesce("own", "inherited")
    has_own_license = col("own").isNotNull()
    origin = (
        when(has_own_license & _is_license_file(), "license_file")
        .when(has_own_license, "header")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    files_with_inherited = join_dimension(
        file_directories, inherited_licenses, ["directory"]
    )
    return files_with_inherited.join(file_licenses, "file", "left").select(
        "file.*",
        resolved_match["license"].alias("license"),
        origin.alias("origin"),
        resolved_match["path"].alias("license_path"),
        (-resolved_match["distance"]).alias("similarity"),
    )


@keeping_only_result
def _detect_file_licenses(
    files: DataFrame, templates: list[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return each ``file`` that contains a license notice, with its best match in ``own``."""
    postings = _build_postings(files.sparkSession, templates)
    prefilter = _build_similarity_prefilter(postings, len(templates), min_similarity)
    notices = _extract_notices(
        files, _select_distinctive_words(files.sparkSession, templates), prefilter
    )
    return (
        _find_best_matches(notices, postings, len(templates))
        .filter(col("similarity") >= min_similarity)
        .groupBy("file")
        .agg(F.min(_match_struct()).alias("own"))
    )


def _select_distinctive_words(
    spark: SparkSession, templates: list[tuple[str, str]]
) -> list[str]:
    """Select the words in each template that occur in the fewest licenses.

    Numbers are used only if a template has no other words. Only the longer half of tied words is
    kept, since short words are common in any text.
    """
    rows = [(license_id, text.lower()) for license_id, text in templates]
    tokenized = create_small_dataframe(
        spark, rows, "license string, text string"
    ).select("license", _extract_words())
    tokenized = tokenized.collect()
    licenses_by_word = defaultdict(set)
    keywords = set()
    for license_id, words in tokenized:
        for word in words:
            licenses_by_word[word].add(license_id)
    for _, words in tokenized:
        if words := set(filter(str.isalpha, words)) or set(words):
            min_count = min(len(licenses_by_word[word]) for word in words)
            rarest = sorted(
                (word for word in words if len(licenses_by_word[word]) == min_count),
                key=len,
            )
            keywords.update(
                w for w in rarest if len(w) >= len(rarest[(len(rarest) - 1) // 2])
            )
    return sorted(keywords)


def _build_postings(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """Return each template's terms with their TF-IDF weights and document frequency (``holders``).

    IDF is computed over the templates only, so a file's result does not depend on the other input
    files.
    """
    weight = col("weight")
    template_window = Window.partitionBy("template")
    rows = [
        (template_id, license_id, text.lower())
        for template_id, (license_id, text) in enumerate(templates)
    ]
    template_texts = create_small_dataframe(
        spark, rows, "template int, license string, text string"
    )
    return stored(
        _count_terms(template_texts, "template", "license")
        .withColumn("holders", F.count("*").over(Window.partitionBy("term")))
        .withColumn("weight", _tf_idf(col("count"), col("holders"), len(rows)))
        .withColumn(
            "unit_weight", weight / sqrt(F.sum(weight * weight).over(template_window))
        )
    )


def _build_similarity_prefilter(
    postings: DataFrame, num_templates: int, min_similarity: float
) -> Callable[[Column], Column]:
    """Build a predicate on a notice's words that is false only if no template can match.

    Cosine similarity is at most the norm of the notice's in-vocabulary terms over its full norm.
    In-vocabulary weights are bounded above per document frequency bucket, using the bucket's
    rarest term and its mean count, since squared weights are concave in the counts.
    Out-of-vocabulary (OOV) weights are bounded below.
    """
    buckets = defaultdict(dict)
    for term, doc_freq in postings.select("term", "holders").distinct().collect():
        buckets[doc_freq.bit_length()][term] = doc_freq
    vocabulary = [term for bucket in buckets.values() for term in bucket]
    threshold_sq = max(min_similarity - _ROUNDING_TOLERANCE, 0) ** 2

    def max_squared_norm(known_terms: Column, bucket: dict[str, int]) -> Column:
        def compute_bound(terms: Column) -> Column:
            num_distinct = size(array_distinct(terms))
            doc_freq = lit(min(bucket.values()))
            total = _evaluate_once(
                num_distinct, lambda n: n * squared_weight(size(terms) / n, doc_freq)
            )
            return when(size(terms) > 0, total).otherwise(0.0)

        return _evaluate_once(
            F.filter(known_terms, lambda term: term.isin(*bucket)), compute_bound
        )

    def squared_weight(count: Column, doc_freq: Column) -> Column:
        return _tf_idf(count, doc_freq, num_templates) ** 2

    def may_match(terms: Column) -> Column:
        def bound_meets_threshold(known_terms: Column) -> Column:
            num_oov = size(array_distinct(terms)) - size(array_distinct(known_terms))
            known_norm_sq = sum(
                (max_squared_norm(known_terms, bucket) for bucket in buckets.values()),
                lit(0.0),
            )
            return (
                1 - threshold_sq
            ) * known_norm_sq >= threshold_sq * num_oov * squared_weight(lit(1), lit(0))

        return _evaluate_once(
            F.filter(terms, lambda term: term.isin(vocabulary)), bound_meets_threshold
        )

    return lambda words: _evaluate_once(_extract_terms(words), may_match)


def _extract_notices(
    files: DataFrame, keywords: list[str], prefilter: Callable[[Column], Column]
) -> DataFrame:
    """Extract lines, paragraphs and whole license files that contain a legal or distinctive word.

    Ordinary prose contains these words too, so candidates are prefiltered before the explode.
    """

    def has_license_words(text: Column, words: Column) -> Column:
        has_keyword = exists(words, lambda word: word.isin(keywords))
        return greatest(*(text.contains(word) for word in _LEGAL_WORDS)) | has_keyword

    def is_notice(text: Column) -> Column:
        return _evaluate_once(
            _extract_words(text),
            lambda words: has_license_words(text, words) & prefilter(words),
        )

    lowercased = files.select("file", lower("text").alias("text"))
    candidate_files = lowercased.filter(
        has_license_words(col("text"), _extract_words())
    )
    license_file_text = array(when(_is_license_file(), col("text")))
    segments = concat(
        split("text", "\n"), split("text", _PARAGRAPH_BREAK), license_file_text
    )
    notices = F.filter(array_distinct(array_compact(segments)), is_notice)
    return candidate_files.select("file", explode(notices).alias("text"))


def _find_best_matches(
    notices: DataFrame, postings: DataFrame, num_templates: int
) -> DataFrame:
    """Return each notice's ``file`` with the best-matching ``license`` and its ``similarity``.

    The templates come from an in-memory list on the driver, which bounds the broadcast size.
    Notices are deduplicated, so a header shared by many files is scored only once.
    """
    weight = col("weight")
    tf_idf = _tf_idf(col("count"), zeroifnull("holders"), num_templates)
    notices = stored(notices.withColumn("notice", unhex(sha2("text", 256))))
    vectors = stored(
        _count_terms(notices.dropDuplicates(["notice"]), "notice")
        .join(broadcast(postings.select("term", "holders").distinct()), "term", "left")
        .select("notice", "term", tf_idf.alias("weight"))
    )
    norms = vectors.groupBy("notice").agg(sqrt(F.sum(weight * weight)).alias("length"))
    best_matches = (
        vectors.join(broadcast(postings.drop("weight")), "term")
        .groupBy("notice", "template", "license")
        .agg(F.round(-F.sum(weight * col("unit_weight")), 9).alias("distance"))
        .groupBy("notice")
        .agg(F.min(struct("distance", "license")).alias("best"))
    )
    cosine = F.round(-col("best.distance") / col("length"), 6).alias("similarity")
    scores = best_matches.join(norms, "notice").select("notice", "best.license", cosine)
    return join_dimension(
        notices.drop("text"), scores, ["notice"], "inner", sized_like=notices
    )


def _extract_words(text: Column | str = "text") -> Column:
    return regexp_extract_all(
        regexp_replace(text, _COPYRIGHT_PATTERN, " "), lit(_WORD_PATTERN), 0
    )


def _extract_terms(words: Column) -> Column:
    """Return the unigrams and bigrams of an array of words."""
    bigrams = transform(
        words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
    )
    return concat(words, array_compact(bigrams))


def _count_terms(texts: DataFrame, *keys: str) -> DataFrame:
    """Count each term per key, ignoring copyright statements and their holder names."""
    terms = explode(_extract_terms(col("words"))).alias("term")
    exploded = texts.select(*keys, _extract_words().alias("words")).select(*keys, terms)
    return exploded.groupBy(*keys, "term").count()


def _tf_idf(count: Column, doc_freq: Column, num_templates: int) -> Column:
    return (1 + log(count)) * (1 + log((num_templates + 1) / (doc_freq + 1)))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _match_struct() -> Column:
    """Build a sortable struct for a match, where the minimum is the best match."""
    return struct(
        (col("license") == ALL_RIGHTS_RESERVED).alias("reserved"),
        (-col("similarity")).alias("distance"),
        "license",
        "file.path",
    )


def _is_license_file() -> Column:
    return col("file.path").rlike(_LICENSE_FILE)


def _directory_parts() -> Column:
    """Return the directory components of a file's path."""
    return array_remove(split(regexp_replace("file.path", "[^/]*$", ""), "/"), "")
