"""Cluster free-text incident descriptions into recurring causes.

Couriers describe a cause, with typos, and add their own details. The causes are not known in
advance, so they are inferred from text that the descriptions share:

1. Normalize and count the descriptions (``wording``). Strip boilerplate suffixes (``detail``) that
   appear after several different causes.
2. Split each text into core phrases (``core``): segments shared with other texts, bounded where
   the adjacent words vary. Boundaries depend on relative incident frequencies, not absolute counts.
3. Set aside phrases that only accompany causes, such as boilerplate prefixes or added details.
4. Treat each phrase with no more frequent similar phrase as a theme, and assign each full text to
   its best-matching theme. Two texts are similar if they share most trigrams of the shorter one.

Every text is included, regardless of frequency. Phrases are bucketed using word unigrams and bigrams
as blocking keys, and are compared only with the most frequent phrase in each bucket.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    arrays_zip,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    length,
    lit,
    max_by,
    md5,
    nvl2,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    try_divide,
    unhex,
    when,
)

from waybill.functions.numbers import percent
from waybill.functions.text import plain_words, trigrams
from waybill.operators.joins import join_lookup
from waybill.operators.numbering import number_rows
from waybill.operators.profiling import sum_or_zero
from waybill.runtime import materialize
from waybill.sources.operational import Source, open_source

MIN_OCCURRENCES = 2
MIN_DISTINCT_TEXTS = 2
MIN_OVERLAP = 0.65
SHINGLE_WORDS = 3
# Split a segment where at least this share of its incidents continue differently.
MIN_CONTINUATION = 0.25
# A text with this share of its most frequent shingle's incidents is not noise: keep all its words.
MIN_SHINGLE_SHARE = 0.05
# Maximum suffix length in words. Longer suffixes are detected as segments.
DETAIL_WORDS = 8
# A suffix is part of a cause if more than this share of its incidents have the same preceding word.
MAX_ATTACHMENT = 0.9
# Shorter segments, such as "en la", are only connectives. They still count in the full text.
MIN_CORE_PHRASE_LENGTH = 6

# Labels for incidents with no text and incidents that match no theme.
NO_TEXT_LABEL = "(sin descripción)"
UNMATCHED_LABEL = "(otras causas)"


def incident_themes(spark: SparkSession, source: Source) -> DataFrame:
    """Return recurring incident causes in descending order of frequency.

    Each cause is labeled with its most frequent spelling, or its normalized text if it never appears
    alone. Two unranked rows cover incidents with no text and unmatched incidents (including
    boilerplate-only descriptions), so ``incidents`` sums to the source table's row count.
    """
    descriptions = (
        open_source(spark, source)["incidents"].groupBy("description").count()
    )
    normalized_texts = materialize(
        descriptions.groupBy(plain_words(col("description")).alias("wording")).agg(
            F.sum("count").alias("incidents"),
            count("description").alias("variants"),
            max_by("description", struct("count", "description")).alias("spelling"),
        )
    )
    (total_incidents,) = normalized_texts.agg(sum_or_zero("incidents")).first()

    suffix_matches = materialize(find_boilerplate_suffixes(normalized_texts))
    suffixes = materialize(
        suffix_matches.select(col("detail").alias("core")).distinct()
    )
    count_aggs = [F.sum(column).alias(column) for column in ("incidents", "variants")]
    standalone_spelling = F.max(when(isnull("opening"), col("spelling")))
    texts = materialize(
        normalized_texts.join(suffix_matches, "wording", "left")
        .groupBy(coalesce("opening", "wording").alias("wording"))
        .agg(
            *count_aggs,
            coalesce(standalone_spelling, F.max("opening")).alias("spelling"),
        )
        .withColumn("id", _fingerprint("wording"))
    )
    segments = materialize(
        _flag_main_segment(materialize(_split_into_segments(texts, suffixes)))
    )
    core_phrases = materialize(find_core_phrases(segments))
    theme_labels = core_phrases.join(
        suffixes.withColumn("is_detail", lit(True)), "core", "left"
    ).selectExpr(
        "id AS theme_id", "core", "ifnull(spelling, core) AS theme", "is_detail"
    )
    assignments = assign_themes(texts, segments, core_phrases)
    causes = materialize(
        assignments.groupBy("theme_id").agg(*count_aggs).join(theme_labels, "theme_id")
    )

    is_theme = (
        (col("incidents") >= MIN_OCCURRENCES)
        & (col("core") != "")
        & isnull("is_detail")
    )
    themes = causes.filter(is_theme).withColumn("rarity", -col("incidents"))
    fallback_label = when(col("core") == "", NO_TEXT_LABEL).otherwise(UNMATCHED_LABEL)
    unmatched_df = (
        causes.filter(~is_theme).groupBy(fallback_label.alias("theme")).agg(*count_aggs)
    )
    share = percent(col("incidents"), lit(total_incidents))
    return (
        number_rows(themes, ["rarity", "theme"], "theme_rank")
        .unionByName(unmatched_df, allowMissingColumns=True)
        .select(
            col("theme_rank").cast("int"),
            "theme",
            "incidents",
            share.alias("share_pct"),
            "variants",
        )
        .orderBy(asc_nulls_last("theme_rank"), "theme")
    )


def find_boilerplate_suffixes(texts: DataFrame) -> DataFrame:
    """Split each ``wording`` ending in boilerplate into a prefix (``opening``) and suffix (``detail``).

    A boilerplate suffix rarely appears alone and follows several prefixes that also occur alone or
    with other continuations. If several suffixes match, the longest is used.
    """
    text = col("wording")
    incidents = col("incidents")
    word_count = regexp_count(text, lit(" ")) + 1
    suffix_length = col("cut")
    prefix, suffix = (
        call_function("substring_index", text, lit(" "), n)
        for n in (word_count - suffix_length, -suffix_length)
    )
    splits = materialize(
        texts.withColumn("cut", explode(sequence(lit(0), lit(DETAIL_WORDS))))
        .filter(suffix_length < word_count)
        .select(text, incidents, prefix.alias("opening"), suffix.alias("detail"))
    )

    def filter_by_context_share(
        df: DataFrame, column: str, adjacent_word: Column, max_share: float
    ) -> DataFrame:
        """Keep ``column`` values whose top ``adjacent_word`` has at most ``max_share`` of their incidents."""
        word_counts = df.groupBy(column, adjacent_word.alias("word")).agg(
            F.sum(incidents).alias("incidents")
        )
        max_count = F.max(when(col("word") != "", incidents)).alias("commonest")
        context_stats = word_counts.groupBy(column).agg(
            F.sum(incidents).alias("reports"), max_count
        )
        return context_stats.filter(col("commonest") <= max_share * col("reports"))

    prefixes = filter_by_context_share(
        splits, "opening", substring_index("detail", " ", 1), 1 - MIN_CONTINUATION
    )
    suffix_splits = splits.filter(col("detail") != "")
    candidates = materialize(
        join_lookup(suffix_splits, materialize(prefixes), "opening", "semi")
    )
    boilerplate = (
        filter_by_context_share(
            candidates, "detail", substring_index("opening", " ", -1), MAX_ATTACHMENT
        )
        .join(texts.select(text.alias("detail"), incidents), "detail", "left")
        .filter(coalesce(incidents, lit(0)) < MIN_CONTINUATION * col("reports"))
    )
    longest_match = F.min(struct("opening", "detail")).alias("parts")
    matches = join_lookup(
        candidates, materialize(boilerplate.select("detail")), "detail", "semi"
    )
    return matches.groupBy(text).agg(longest_match).select(text, "parts.*")


def find_core_phrases(segments: DataFrame) -> DataFrame:
    """Return each distinct ``core`` with its ``id``, usual spelling and ranking key (``standing``).

    A phrase is a ``cause`` if it is the main segment in at least half of its incidents. Causes rank
    first, with ties broken by frequency.
    """
    incidents = F.sum("incidents")
    is_cause = 2 * F.sum(col("incidents") * col("main").cast("int")) >= incidents
    return (
        segments.groupBy("core")
        .agg(
            is_cause.alias("cause"),
            incidents.alias("reports"),
            F.max("spelling").alias("spelling"),
        )
        .withColumn("id", _fingerprint("core"))
        .select(
            "id", "core", "spelling", struct("cause", "reports", "id").alias("standing")
        )
    )


def assign_themes(
    texts: DataFrame, segments: DataFrame, core_phrases: DataFrame
) -> DataFrame:
    """Add the best-matching ``theme_id`` to each text, falling back to its main phrase's id.

    Both the full text and its main phrase are matched, so truncated causes are still recognized.
    """
    outranked = _find_similar_texts(core_phrases, core_phrases).filter(
        col("leader") > col("standing")
    )
    themes = materialize(core_phrases.join(outranked, "id", "anti"))
    main_segments = join_lookup(
        segments.filter("main"),
        core_phrases.select("core", "standing"),
        "core",
        "inner",
    )
    query_text = explode(array_distinct(array("wording", "core"))).alias("core")
    queries = materialize(
        main_segments.join(texts, "id").select("id", "standing", query_text)
    )
    # Weight by overlap: a long text shares many trigrams with any theme, but nearly all only with its own.
    score = col("shared") * col("overlap")
    best_theme_id = F.max(struct("leader.cause", score, "leader"))["leader"]["id"]
    matches = (
        _find_similar_texts(queries, themes)
        .groupBy("id")
        .agg(best_theme_id.alias("theme_id"))
    )
    fallback_ids = queries.select("id", col("standing.id").alias("own_id")).distinct()
    return (
        texts.join(fallback_ids, "id")
        .join(matches, "id", "left")
        .select(*texts.columns, coalesce("theme_id", "own_id").alias("theme_id"))
    )


def _split_into_segments(texts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Return one row per text ``id`` and ``core`` phrase. Only unsplit texts have a ``spelling``.

    A text that accounts for most incidents of each of its shingles is canonical and is not split.
    """
    token_structs = arrays_zip(
        split("wording", " ").alias("word"),
        _word_ngrams(col("wording"), SHINGLE_WORDS).alias("shingle"),
    )
    tokens = texts.select(
        "id", "incidents", posexplode(token_structs).alias("at", "step")
    )
    tokens = join_lookup(
        tokens.select("*", "step.*").drop("step"),
        _find_shared_shingles(texts),
        "shingle",
    )

    # Each window partition holds the tokens of a single text.
    token_window = Window.partitionBy("id").orderBy("at")
    share = col("incidents") / F.max("own").over(Window.partitionBy("id"))
    tokens = tokens.withColumn("share", share).filter(col("share") <= 0.5)
    tokens = tokens.withColumn(
        "shared", isnotnull("own") | (col("share") >= MIN_SHINGLE_SHARE)
    )

    def any_lagged(flag_col: str, offsets: range) -> Column:
        return greatest(
            lit(False), *(lag(flag_col, n).over(token_window) for n in offsets)
        )

    # Use the first of nearby forks and the last of nearby merges, so a cause keeps its article ("el").
    width = SHINGLE_WORDS
    is_fork = any_lagged("forks", range(width, width + 1)) & ~any_lagged(
        "forks", range(width + 1, 2 * width)
    )
    is_merge = any_lagged("merges", range(1)) & ~any_lagged(
        "merges", range(1 - width, 0)
    )
    is_segment_start = ~any_lagged("shared", range(1, width)) | is_fork | is_merge
    segment_text = array_join(
        sort_array(collect_list(struct("at", "word")))["word"], " "
    )
    shared_segments = (
        tokens.withColumns(
            {"begins": is_segment_start, "covered": any_lagged("shared", range(width))}
        )
        .withColumn("stretch", count_if("begins").over(token_window))
        .filter("covered")
        .groupBy("id", "stretch")
        .agg(segment_text.alias("core"))
        .filter(length("core") >= MIN_CORE_PHRASE_LENGTH)
        .select("id", "core")
        .distinct()
        .join(suffixes, "core", "anti")
    )
    spelling = when(col("core") == col("wording"), col("spelling"))
    return (
        texts.join(shared_segments, "id", "left")
        .withColumn("core", coalesce("core", "wording"))
        .withColumns({"spelling": spelling, "length": length("wording")})
        .select("id", "core", "incidents", "spelling", "length")
    )


def _find_shared_shingles(texts: DataFrame) -> DataFrame:
    """Return each shared ``shingle`` with its incident count (``own``) and fork and merge flags."""

    def count_ngrams(n: int) -> DataFrame:
        ngram = explode(array_distinct(_word_ngrams(col("wording"), n))).alias(
            "shingle"
        )
        grouped = texts.select(ngram, "incidents").groupBy("shingle")
        return grouped.agg(
            F.sum("incidents").alias("own"), count("*").alias("wordings")
        )

    def has_varied_context(side: str) -> Column:
        return coalesce(F.max(side), lit(0)) <= (1 - MIN_CONTINUATION) * F.max("own")

    counts = count_ngrams(SHINGLE_WORDS)
    extended_counts = count_ngrams(SHINGLE_WORDS + 1)
    for side, word_count in (("after", SHINGLE_WORDS), ("before", -SHINGLE_WORDS)):
        context_counts = extended_counts.select(
            substring_index("shingle", " ", word_count), "own"
        )
        counts = counts.unionByName(
            context_counts.toDF("shingle", side), allowMissingColumns=True
        )
    totals = (F.max(name).alias(name) for name in ("own", "wordings"))
    return materialize(
        counts.groupBy("shingle")
        .agg(
            has_varied_context("after").alias("forks"),
            has_varied_context("before").alias("merges"),
            *totals,
        )
        .filter(col("wordings") >= MIN_DISTINCT_TEXTS)
    )


def _flag_main_segment(segments: DataFrame) -> DataFrame:
    """Flag the most frequent non-boilerplate segment of each text as ``main``.

    Boilerplate rarely appears alone and often co-occurs with a candidate cause: a rarer phrase that
    makes up most of the remaining text, or is too frequent by comparison to be shared by chance.
    """
    standalone_count = F.sum(nvl2("spelling", "incidents", lit(0))).alias("alone")
    frequency_aggs = F.sum("incidents").alias("reports"), count("*").alias("wordings")
    phrase_counts = materialize(
        segments.groupBy("core").agg(*frequency_aggs, standalone_count)
    )
    text_window = Window.partitionBy("id")
    phrase = when(col("core").contains(" "), struct("reports", "wordings", "core"))

    def is_candidate_cause(other: Column) -> Column:
        covers_remainder = 2 * length(other["core"]) >= col("length") - length("core")
        is_frequent = other["wordings"] >= sqrt("wordings")
        return (other["reports"] < col("reports")) & (covers_remainder | is_frequent)

    stats_df = join_lookup(segments, phrase_counts, "core", "inner")
    stats_df = materialize(
        stats_df.withColumn("phrases", collect_list(phrase).over(text_window))
        .withColumn("frames", exists("phrases", is_candidate_cause))
        .drop("phrases")
    )
    cooccurrences = F.sum(col("incidents") * col("frames").cast("int"))
    often_cooccurs = cooccurrences >= MIN_CONTINUATION * F.max("reports")
    is_boilerplate = (
        often_cooccurs & (F.max("alone") < MIN_CONTINUATION * cooccurrences)
    ).alias("stock")
    main_segment = F.max(struct(~col("stock"), "reports", length("core"), "core")).over(
        text_window
    )
    return join_lookup(
        stats_df,
        materialize(stats_df.groupBy("core").agg(is_boilerplate)),
        "core",
        "inner",
    ).select(*segments.columns, (main_segment["core"] == col("core")).alias("main"))


def _find_similar_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair each text ``id`` with every similar candidate (``leader``) by trigram overlap.

    A text is compared with its own core phrase and the top candidate in each of its buckets. A
    lower-ranked candidate must have no more trigrams than the text, so that long, rare descriptions
    do not absorb shorter ones.
    """
    phrase = col("core")
    candidate_rank = col("leader")
    blocking_key = explode(
        array_union(_word_ngrams(phrase, 1), _word_ngrams(phrase, 2))
    ).alias("bucket")
    top_candidates = materialize(
        candidates.select(blocking_key, "standing")
        .groupBy("bucket")
        .agg(F.max("standing").alias("leader"))
    )
    pairs = materialize(
        join_lookup(texts.select("id", blocking_key), top_candidates, "bucket", "inner")
        .select("id", "leader")
        .union(texts.select("id", "standing"))
        .distinct()
    )
    candidate_trigrams = candidates.select(
        col("standing").alias("leader"), trigrams(phrase).alias("theirs")
    )
    text_trigrams = texts.select("id", "standing", trigrams(phrase).alias("own"))
    return (
        join_lookup(pairs, candidate_trigrams, "leader", "inner")
        .join(text_trigrams, "id")
        .filter((candidate_rank >= col("standing")) | (size("theirs") <= size("own")))
        .withColumn("shared", size(array_intersect("own", "theirs")))
        .withColumn("overlap", try_divide("shared", least(size("own"), size("theirs"))))
        .filter(col("overlap") >= MIN_OVERLAP)
    )


def _word_ngrams(text: Column, n: int) -> Column:
    """Return the word n-grams of ``text`` in order. Words must be separated by single spaces."""
    return regexp_extract_all(
        text, lit(rf"(?<![^ ])(?=([^ ]+(?: [^ ]+){{{n - 1}}}))"), 1
    )


def _fingerprint(text_col: str) -> Column:
    return unhex(md5(text_col))
