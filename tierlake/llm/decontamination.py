"""Benchmark contamination detection, including questions with changed numbers, names or units.

Texts are normalized to templates that replace these tokens with typed placeholders, called slots.
Template n-grams are joined by hash, and a match is kept if the document fills the slots
consistently. Literal n-grams are also joined, to catch exact copies of n-grams that are mostly
slots. Only built-in Spark expressions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tierlake.llm.corpus import stored, sanitized_text
from tierlake.llm.sieve import join_by_id, split_by_bloom_filter
from tierlake.operators.joins import join_dimension

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
# Matches a word with combining marks, a number with separators, or a currency/percent/degree sign.
_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,8}|[\p{Sc}%°]"
# Numbers commonly spelled out in questions.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time and currency. Regular units form their plural with "s".
_REGULAR_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart
    gallon second minute hour day week month year cent dollar euro rupee degree
""".split()
_OTHER_UNITS = """
    inch inches foot feet mm cm km ft mph mg kg oz lb lbs ml percent yen % ° $ € £ ¥
""".split()
_UNITS = [*_REGULAR_UNITS, *(f"{unit}s" for unit in _REGULAR_UNITS), *_OTHER_UNITS]
# Common sentence-initial words that are not treated as names when capitalized.
_SENTENCE_OPENERS = """
    a after an and as at by each for from he how if in is it of on she that the then there they
    this to we what when where which who why with you
""".split()


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 8
) -> DataFrame:
    """Compute the benchmark item's token coverage for each matching ``(doc_id, item_id)`` pair.

    ``matched_tokens`` counts how many of the ``item_tokens`` fall in matching n-grams, and
    ``reparameterised`` indicates that a slot value differs. A passage is consistent if each item
    value maps to a single document value and distinct names stay distinct. In an inconsistent
    passage, only unchanged n-grams count. Matching ignores punctuation, whitespace and conversion
    of a whole passage to upper or lower case.

    An item shorter than ``ngram_size`` is a single n-gram. If literal tokens make up less than half
    of ``ngram_size``, the template is too generic and the words must match exactly. A passage of
    only numbers and units, such as a count from 1 to 20, does not match an item that also has words.

    Null or empty texts, and items with no tokens or a null id, never match. Texts are searched in
    full regardless of length. Matches of rows with the same id, or a null id, are aggregated.
    """
    case_variants = explode(array(sanitized_text(), lower(sanitized_text()))).alias(
        "text"
    )
    items = benchmark.dropna(subset="item_id").select("item_id", case_variants)
    items = stored(build_templates(items, "item_id")).filter(size("words") > 0)
    ngram_template = F.slice("template", col("place") + 1, col("width"))
    is_informative = (_count_literal_tokens(ngram_template) > 0) | (
        _count_literal_tokens(col("template")) == 0
    )
    ngram_index = stored(
        _windows(
            items.withColumn("width", least(size("words"), lit(ngram_size))), ngram_size
        )
        .filter(
            col("literal") | (2 * _count_literal_tokens(ngram_template) >= ngram_size)
        )
        .select(
            "item_id",
            size("words").alias("item_tokens"),
            ngram_template.alias("shape"),
            is_informative.alias("telling"),
            *_window_columns(),
        )
        .withColumnsRenamed({"place": "item_place", "values": "item_values"})
        .distinct()
    )
    widths = sorted(
        width for (width,) in ngram_index.select(size("shape")).distinct().collect()
    )
    doc_templates = build_templates(docs, "doc_id").withColumn(
        "width", explode(lit(widths or [ngram_size]))
    )
    # The Bloom filter drops nearly all corpus n-grams map-side, before any shuffle.
    candidates, _ = split_by_bloom_filter(
        _windows(doc_templates, ngram_size), ngram_index, "key"
    )
    candidates = stored(candidates.select("doc_id", *_window_columns()))

    slots = arrays_zip(*(col(name) for name in ("shape", "item_values", "values")))
    positions = sequence("item_place", col("item_place") + size("shape") - 1)
    passages = (
        join_dimension(candidates, ngram_index, ["key", "pattern"], "inner")
        .groupBy("doc_id", "item_id", "item_tokens", col("place") - col("item_place"))
        .agg(
            _collect_distinct_entries(
                F.filter(slots, lambda slot: _is_slot(slot["shape"]))
            ).alias("slots"),
            _collect_distinct_entries(positions).alias("places"),
            _collect_distinct_entries(
                when(col("values") == col("item_values"), positions)
            ).alias("unchanged"),
            bool_or("telling").alias("telling"),
        )
        .filter("telling")
    )
    is_consistent = _has_consistent_slots(col("slots"))
    matched_positions = when(is_consistent, col("places")).otherwise(col("unchanged"))
    has_changed_slot = exists(
        "slots", lambda slot: slot["item_values"] != slot["values"]
    )
    return (
        passages.groupBy("doc_id", "item_id")
        .agg(
            size(_collect_distinct_entries(matched_positions)).alias("matched_tokens"),
            F.max("item_tokens").alias("item_tokens"),
            bool_or(is_consistent & has_changed_slot).alias("reparameterised"),
        )
        .filter(col("matched_tokens") > 0)
    )


def find_contaminated_docs(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tokens: int = 13,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Find documents whose match with a benchmark item reaches ``min_tokens`` or ``min_coverage``.

    For each ``doc_id``, return the number of such items (``n_items``), the largest matched fraction
    of any of them (``coverage``), and whether any was ``reparameterised``.
    """
    coverage = col("matched_tokens") / col("item_tokens")
    return (
        find_benchmark_matches(docs, benchmark)
        .filter((col("matched_tokens") >= min_tokens) | (coverage >= min_coverage))
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            F.max(coverage).alias("coverage"),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )


def flag_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and contamination metrics for each row.

    The metrics come from :func:`find_contaminated_docs` and are 0 or false for clean documents.
    """
    contaminated_df = stored(find_contaminated_docs(docs, benchmark)).withColumnRenamed(
        "doc_id", "leaking_id"
    )
    return (
        docs.select("doc_id")
        .join(contaminated_df, expr("doc_id <=> leaking_id"), "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            *contaminated_df.columns[1:],
        )
        .fillna({"n_items": 0, "coverage": 0.0, "reparameterised": False})
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, preserving all columns."""
    contaminated_ids = stored(find_contaminated_docs(docs, benchmark).select("doc_id"))
    return join_by_id(docs, contaminated_ids, "anti")


def build_templates(df: DataFrame, id_col: str) -> DataFrame:
    """Tokenize each text, returning its id, lowercase ``words`` and their ``template``."""
    tokens = regexp_extract_all(sanitized_text(), lit(_TOKEN_PATTERN), 0).alias(
        "tokens"
    )
    tokenized_df = df.select(id_col, tokens).withColumn(
        "words", transform("tokens", lower)
    )
    return tokenized_df.select(
        id_col,
        "words",
        zip_with("tokens", "words", _canonicalize_token).alias("template"),
    )


def _canonicalize_token(token: Column, word: Column) -> Column:
    is_capitalized = (token != word) & (token != upper(token))
    return (
        when(word.isin(_UNITS), UNIT)
        .when(word.between("0", ":") | word.isin(_NUMBER_WORDS), NUMBER)
        .when(is_capitalized & ~word.isin(_SENTENCE_OPENERS), NAME)
        .otherwise(word)
    )


def _windows(templates: DataFrame, ngram_size: int) -> DataFrame:
    """Explode templates into n-grams of ``width`` tokens, two rows per start position (``place``).

    The join ``key`` is a hash of the words in the ``literal`` row and of the template in the other.
    """
    position, width = col("place"), col("width")
    # Use an outer explode so Spark does not infer an empty-array filter that repeats tokenization.
    exploded_tokens = posexplode_outer("keyed").alias("place", "token")
    next_tokens = (
        when(width > i, get("keyed", position + i)) for i in range(1, ngram_size)
    )
    return (
        templates.withColumn("literal", explode(lit([False, True])))
        .withColumn(
            "keyed", when(col("literal"), col("words")).otherwise(col("template"))
        )
        .select("*", exploded_tokens)
        .filter(position + width <= size("keyed"))
        .withColumn("key", xxhash64("token", *next_tokens))
    )


def _window_columns() -> list[Column | str]:
    """Return an n-gram's ``key``, ``place``, hash input (``pattern``) and words (``values``)."""
    start, width = col("place") + 1, col("width")
    pattern = F.slice("keyed", start, width)
    values = F.slice("words", start, width)
    return ["key", "place", pattern.alias("pattern"), values.alias("values")]


def _count_literal_tokens(template: Column) -> Column:
    return size(F.filter(template, lambda token: ~_is_slot(token)))


def _is_slot(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def _collect_distinct_entries(array_col: Column) -> Column:
    """Collect the distinct elements of a group's arrays, which all refer to one benchmark item."""
    return array_distinct(flatten(collect_set(array_col)))


def _has_consistent_slots(slots: Column) -> Column:
    def is_unique_by(pairs: Column, field: str) -> Column:
        distinct_values = array_distinct(transform(pairs, lambda pair: pair[field]))
        return size(distinct_values) == size(pairs)

    name_slots = F.filter(slots, lambda slot: slot["shape"] == NAME)
    return is_unique_by(slots, "item_values") & is_unique_by(name_slots, "values")
