"""Reconstruct conversation threads from email or forum messages that quote each other.

Messages need no thread id or reply header. Each is parsed into its original text and nested levels
of ``>`` quotes, and every sentence is hashed ignoring case, punctuation and line wrapping. A quote
is matched to the earlier message whose original text overlaps it the most.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    first,
    flatten,
    floor,
    format_string,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    map_from_arrays,
    map_values,
    map_zip_with,
    min_by,
    nvl2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from waybill.llm.corpus import sanitized_text
from waybill.llm.expressions import let, total
from waybill.operators.groups import with_group_stats
from waybill.operators.joins import join_lookup, resolve_keys
from waybill.operators.numbering import number_rows
from waybill.operators.windows import (
    RunningAggregate,
    max_before,
    sum_before,
    with_running_aggregates,
)
from waybill.runtime import materialize

TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
DEFAULT_ROLE = "user"
MESSAGES_PER_BLOCK = 4096
# A quote with more sentences than this batches several into each search for competing sources.
SEARCHES_PER_QUOTE = 32

_QUOTE_PREFIX_PATTERN = r"^(?:[ \t]*+>)++ ?"
_BLOCK_PATTERN = r"(?dm)(?:^[ \t]*+>.*+\n?)++|(?:^(?![ \t]*+>).*+\n?)++"
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s|\n[ \t]*\n"

# An attribution is a trailing sentence with a time or sender, a verb such as "wrote", and a colon.
_WROTE_PATTERN = r"(?:wrote|writes|schrieb|a écrit|escribió)[^.!?:\n]{0,80}:\s*\z"
_TIME_PATTERN = (
    r"(?:On|At|Earlier|Yesterday|Today|Am|Le|El)\b"
    r"(?:(?![!?]|(?<=[\p{L}\d]{2})\. +\p{Lu}).){0,200}"
)
_SENDER_PATTERN = r"""(?:(?:["<\p{Lu}][^\s,!?]*+|[^\s@]++@\S++)(?<![\p{L}\d]{2}\.) ){1,5}|[^\s.,!?]++ """
_ATTRIBUTION_PATTERN = rf"(?m)(?:^[ \t]*+|(?<=[.!?]) ++)(?:{_TIME_PATTERN}|{_SENDER_PATTERN}){_WROTE_PATTERN}"


def parse_quotes(text: Column) -> Column:
    """Parse each line into ``depth`` and ``content``, removing attributions like "Ada wrote:"."""

    def parse_line(line: Column) -> Column:
        depth = regexp_count(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">"))
        return struct(
            depth.alias("depth"),
            regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("content"),
        )

    def strip_attributions(lines: Column) -> Column:
        def strip_line(line: Column, pos: Column) -> Column:
            next_depths = (get(lines, pos + offset)["depth"] for offset in (1, 2))
            stripped = line.withField(
                "content", regexp_replace(line["content"], _ATTRIBUTION_PATTERN, "")
            )
            return when(greatest(*next_depths) > line["depth"], stripped).otherwise(
                line
            )

        return transform(lines, strip_line)

    return let(transform(split(text, r"\r?\n"), parse_line), strip_attributions)


def build_conversations(
    messages: DataFrame, min_overlap: float = 0.3, turn_template: str = TURN_TEMPLATE
) -> DataFrame:
    """Return one row per message with quotes removed, sorted by conversation and reply order.

    ``messages`` has ``message_id``, ``sent_at``, ``role`` and ``text``; other columns are ignored.
    A message's ``parent_id`` is the earlier message whose original text exactly matches its
    outermost quote, or else the one with the largest overlap, covering at least a ``min_overlap``
    fraction of the quote. Ties go to the latest message. If that source is missing, the next quote
    level links it to the nearest known ancestor; ``quote_depth`` records the level used.
    ``conversation_id`` is the id of the root message and ``turn`` is the reply depth. The first
    reply inherits its parent's ``branch``, initially 0, and every other reply starts a
    higher-numbered one; rows are ordered by branch. ``chat`` is the role and text formatted with
    ``turn_template``. No row holds a whole conversation, so conversation size is unbounded.

    Lines starting with ``>`` are removed only if they follow an attribution, or if at least
    ``min_overlap`` of one of their levels appears in earlier messages. Others, such as code after a
    prompt, are kept. On the line introducing a quote, only the attribution is removed.

    Null timestamps sort last, and ties are broken by id, then by hash. Every row is a separate
    message, even a duplicate or one without an id; among identical originals the latest is the
    parent. A null or empty text starts a conversation, and a null role is rendered as ``user``.
    Text length is unbounded: matching is linear in a quote's length for each candidate source.
    """
    inputs = messages.select(
        "sent_at", "message_id", "role", sanitized_text().alias("text")
    )
    inputs = inputs.withColumn("content", xxhash64("role", "text"))
    parsed = materialize(
        number_rows(
            materialize(inputs), ["sent_at", "message_id", "content"], "message"
        ).select(
            "message",
            "message_id",
            "role",
            _parts(col("text")).alias("parts"),
            let(parse_quotes(col("text")), _extract_passages).alias("passages"),
        )
    )
    quotes = materialize(
        _build_quotes(parsed.select("message", inline("passages")), min_overlap)
    )
    parents = materialize(_find_parents(parsed, quotes))
    root_ids = parsed.select(
        col("message").alias("root"), col("message_id").alias("first_id")
    )
    replies = join_lookup(_resolve_thread_roots(parents), root_ids, "root").join(
        parents, "message"
    )

    ambiguous = parsed.filter(F.size(array_compact("parts.doubt")) > 0).select(
        "message"
    )
    seen_passages = flatten(collect_list("sentences.passage")).alias("said")
    seen_by_message = (
        quotes.join(ambiguous, "message", "semi").groupBy("message").agg(seen_passages)
    )
    turns = (
        parsed.join(replies, "message", "left")
        .join(seen_by_message, "message", "left")
        .select(
            coalesce("root", "message").alias("root"),
            nvl2("root", "first_id", "message_id").alias("conversation_id"),
            coalesce("branch", lit(0)).alias("branch"),
            coalesce("turn", lit(0)).alias("turn"),
            *("message_id", "parent_id", "quote_depth", "role"),
            _extract_original_text(col("parts"), col("said"), min_overlap).alias(
                "text"
            ),
        )
    )
    chat = format_string(turn_template, coalesce("role", lit(DEFAULT_ROLE)), "text")
    return turns.orderBy("root", "branch", "turn").drop("root").withColumn("chat", chat)


def _parts(text: Column) -> Column:
    """Split a text into quoted and unquoted ``text`` blocks, removing attributed quotes.

    A quoted block without an attribution is ambiguous, so its passages are stored in ``doubt``.
    """

    def classify_blocks(blocks: Column) -> Column:
        def build_part(block: Column, pos: Column) -> Column:
            is_quoted = block.rlike(_QUOTE_PREFIX_PATTERN)
            is_attributed = get(blocks, pos - 1).rlike(_WROTE_PATTERN)
            cleaned = (
                when(is_quoted & is_attributed, "\n")
                .when(is_quoted | (pos + 1 == F.size(blocks)), block)
                .otherwise(regexp_replace(block, _ATTRIBUTION_PATTERN, "\n"))
            )
            passages = let(parse_quotes(block), _extract_passages)
            ambiguous_passages = when(
                is_quoted & ~is_attributed.eqNullSafe(True), passages
            )
            return struct(cleaned.alias("text"), ambiguous_passages.alias("doubt"))

        return transform(blocks, build_part)

    normalized = replace(text, lit("\r\n"), lit("\n"))
    return let(regexp_extract_all(normalized, lit(_BLOCK_PATTERN), 0), classify_blocks)


def _extract_original_text(
    parts: Column, seen_passages: Column, min_overlap: float
) -> Column:
    """Concatenate the parts, dropping ambiguous ones that ``seen_passages`` confirms as quotes."""

    def render_part(part: Column) -> Column:
        def meets_min_overlap(depth: Column) -> Column:
            level = F.filter(part["doubt"], lambda passage: passage["depth"] == depth)
            return _overlap_size(level, seen_passages) >= greatest(
                min_overlap * _total_size(level), lit(1)
            )

        is_quote = exists(array_distinct(part["doubt"]["depth"]), meets_min_overlap)
        return when(is_quote, "\n").otherwise(part["text"])

    joined = array_join(transform(parts, render_part), "")
    return btrim(regexp_replace(joined, r"\n{3,}", "\n\n"), lit("\n"))


def _text_at_depth(lines: Column, depth: Column | int) -> Column:
    """Return the text at one quote depth, with lines at other depths left blank."""
    contents = transform(
        lines, lambda line: when(line["depth"] == depth, line["content"])
    )
    return array_join(contents, "\n", null_replacement="")


def _extract_passages(lines: Column) -> Column:
    """Return each level's distinct sentences as ``depth``, ``passage`` (a hash) and ``size``.

    An extra passage of size 0 is a fingerprint of all the level's sentences together.
    """

    def extract_level(depth: Column) -> Column:
        def build_passage(content: Column, size: Column) -> Column:
            fields = (
                depth.alias("depth"),
                xxhash64(content).alias("passage"),
                size.alias("size"),
            )
            return struct(*fields)

        def append_fingerprint(passages: Column) -> Column:
            fingerprint = build_passage(sort_array(passages["passage"]), lit(0))
            return when(
                F.size(passages) > 0, array_append(passages, fingerprint)
            ).otherwise(passages)

        sentences = split(lower(_text_at_depth(lines, depth)), _SENTENCE_BREAK_PATTERN)
        normalized = transform(
            sentences, lambda text: regexp_replace(text, r"[^\p{L}\p{N}]+", "")
        )
        distinct = array_distinct(array_remove(normalized, ""))
        return let(
            transform(distinct, lambda text: build_passage(text, length(text))),
            append_fingerprint,
        )

    return flatten(transform(array_distinct(lines["depth"]), extract_level))


def _build_quotes(passages: DataFrame, min_overlap: float) -> DataFrame:
    """Return each quote's previously seen ``sentences`` and the overlap size ``needed`` to match.

    Sentences are sorted rarest first, each with the number of earlier source messages (``holders``)
    and the ``latest`` of them. ``verbatim`` is the latest earlier message whose original text
    exactly matches the quote.
    """
    source_message = when(col("depth") == 0, col("message"))
    with_sources = _with_running_aggregates(
        passages,
        "passage",
        holders=sum_before(isnotnull(source_message)),
        latest=max_before(source_message),
    )
    is_fingerprint = col("size") == 0
    sentence = struct("holders", "passage", "size", "latest")
    seen_sentence = when(isnotnull("latest") & ~is_fingerprint, sentence)
    return (
        with_sources.filter(col("depth") > 0)
        .repartition("message")
        .groupBy("message", "depth")
        .agg(
            (min_overlap * F.sum("size")).alias("needed"),
            sort_array(collect_list(seen_sentence)).alias("sentences"),
            F.max(when(is_fingerprint, col("latest"))).alias("verbatim"),
        )
    )


def _find_parents(parsed: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return ``parent``, ``parent_id`` and ``quote_depth`` for each ``message`` with a parent."""
    sources = quotes.select(
        "message", "depth", col("verbatim").alias("parent")
    ).dropna()
    partial_quotes = quotes.filter(
        isnull("verbatim") & (_total_size(col("sentences")) >= col("needed"))
    )
    if not partial_quotes.isEmpty():
        original_passages = F.filter("passages", lambda passage: passage["depth"] == 0)[
            "passage"
        ]
        originals = parsed.select(
            col("message").alias("parent"), original_passages.alias("held")
        )
        sources = sources.union(_find_best_sources(partial_quotes, originals))
    outermost = sources.groupBy("message").agg(
        min_by("parent", "depth").alias("parent"), F.min("depth").alias("quote_depth")
    )
    parent_ids = parsed.select(
        col("message").alias("parent"), col("message_id").alias("parent_id")
    )
    return join_lookup(materialize(outermost), parent_ids, "parent")


def _find_best_sources(quotes: DataFrame, originals: DataFrame) -> DataFrame:
    """Return ``message``, ``depth`` and ``parent`` for quotes with enough overlap with an original.

    The result is the same as comparing each quote with every earlier message. The latest sources of
    its rarest sentences are scored first, which resolves most quotes. Other sources are scored only
    if they could still rank higher, so a common greeting seldom triggers that search.
    """
    sentences = col("sentences")
    rarest = F.filter(
        sentences, lambda sentence: sentence["holders"] == sentences[0]["holders"]
    )
    candidates = quotes.withColumn("parent", explode(array_distinct(rarest["latest"])))
    scored = materialize(
        join_lookup(candidates, originals, "parent", "inner")
        .groupBy("message", "depth", "needed")
        .agg(
            F.max(_source(sentences)).alias("best"), first(sentences).alias("sentences")
        )
        .withColumn(
            "sentences", when(col("best.size") < _total_size(sentences), sentences)
        )
    )
    return (
        scored.drop("sentences")
        .unionByName(_find_competing_sources(scored, originals))
        .filter(col("best.size") >= col("needed"))
        .groupBy("message", "depth")
        .agg(F.max("best")["parent"].alias("parent"))
    )


def _find_competing_sources(quotes: DataFrame, originals: DataFrame) -> DataFrame:
    """Find the best earlier source of sentences whose sources could outrank their quote's ``best``.

    A candidate is found through the rarest quoted sentence it contains, so only that sentence and
    the more frequent ones count towards its score. Quotes that agree on those share one search: the
    sources of a footer are scored once for all of them, and each quote takes the best match as of
    its own time.
    """
    num_sentences = F.size("sentences")
    stride = ceil(num_sentences / SEARCHES_PER_QUOTE).cast("int")
    probes = F.filter(
        F.slice("sentences", "at", stride), lambda sentence: sentence["holders"] > 1
    )
    remaining = F.slice("sentences", "at", num_sentences)
    targets = transform(
        remaining, lambda sentence: sentence.dropFields("holders", "latest")
    )
    upper_bound = _total_size(col("wanted"))
    best_size = col("best.size")
    is_later = array_max("probes.latest") > col("best.parent")
    can_improve = (upper_bound >= col("needed")) & (
        (upper_bound > best_size) | ((upper_bound == best_size) & is_later)
    )
    quote_cols = ("message", "depth", "needed")
    requests = materialize(
        quotes.filter(num_sentences > 0)
        .withColumn("at", explode(sequence(lit(1), num_sentences, stride)))
        .select(
            *quote_cols,
            "best",
            probes.alias("probes"),
            sort_array(targets).alias("wanted"),
        )
        .filter((F.size("probes") > 0) & can_improve)
        .select(*quote_cols, col("probes.passage").alias("probes"), "wanted")
        .withColumn("search", xxhash64("probes", "wanted"))
    )
    searches = materialize(
        requests.select("search", "probes", "wanted").dropDuplicates(["search"])
    )
    probe_passages = searches.select("search", explode("probes").alias("passage"))
    inverted_index = originals.select("parent", explode("held").alias("passage"))
    candidates = materialize(
        join_lookup(inverted_index, probe_passages, "passage", "inner")
        .drop("passage")
        .distinct()
    )
    lookups = {"search": searches.drop("probes"), "parent": originals}
    scored = materialize(
        resolve_keys(candidates, lookups).select(
            "search",
            col("parent").alias("message"),
            lit(0).alias("depth"),
            _source(col("wanted")).alias("source"),
        )
    )
    timeline = requests.select("search", *quote_cols).unionByName(
        scored, allowMissingColumns=True
    )
    running_best = _with_running_aggregates(
        timeline, "search", best=max_before(col("source"))
    )
    return running_best.filter(col("depth") > 0).select(*quote_cols, "best")


def _with_running_aggregates(
    df: DataFrame, by: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates in message order, with a message's quotes before its original text."""
    with_sort_key = df.withColumn("place", struct("message", -col("depth")))
    block = floor(col("message") / MESSAGES_PER_BLOCK)
    return with_running_aggregates(
        with_sort_key, by=[by], order="place", block=block, **aggregates
    ).drop("place")


def _source(sentences: Column) -> Column:
    """Pair a source with the ``size`` of its overlap with ``sentences``; better ones sort higher."""
    return struct(_overlap_size(sentences, col("held")).alias("size"), "parent")


def _total_size(sentences: Column) -> Column:
    return total(sentences["size"])


def _overlap_size(sentences: Column, passages: Column) -> Column:
    """Sum the sizes of the sentences found in ``passages``, in time linear in both inputs."""

    def sum_sizes(shared: Column) -> Column:
        sizes = map_from_arrays(sentences["passage"], sentences["size"])
        shared_map = map_from_arrays(shared, shared)
        shared_sizes = map_zip_with(
            sizes, shared_map, lambda _, size, match: nvl2(match, size, lit(0))
        )
        return total(map_values(shared_sizes))

    return let(array_intersect(sentences["passage"], passages), sum_sizes)


def _resolve_thread_roots(parents: DataFrame) -> DataFrame:
    """Return each reply's ``root`` and ``turn``, and the reply, if any, that started its ``branch``.

    Uses pointer jumping: each iteration doubles the distance covered.
    """
    siblings = with_group_stats(parents, ["parent"], eldest=F.min("message"))
    branch_expr = "nullif(message, eldest) AS branch"
    paths = materialize(
        siblings.selectExpr(
            "message", "parent AS root", "1L AS turn", branch_expr, "false AS done"
        )
    )
    while not paths.filter(~col("done")).isEmpty():
        ancestor_paths = paths.toDF("root", "further", "distance", "fork", "arrived")
        extended_paths = join_lookup(
            paths.filter(~col("done")), ancestor_paths, "root"
        ).select(
            "message",
            coalesce("further", "root").alias("root"),
            (col("turn") + coalesce("distance", lit(0))).alias("turn"),
            coalesce("branch", "fork").alias("branch"),
            coalesce("arrived", lit(True)).alias("done"),
        )
        paths = materialize(
            paths.filter("done")
            .unionByName(extended_paths)
            .hint("rebalance", "message")
        )
    return paths.drop("done")
