"""Finding benchmark items in documents, also with other numbers, names or units, in SQL functions.

"Tom drives 5 km" and "Maria drives 12 miles" share the template "<name> drives <number> <unit>".
Windows of both the words and the template are hashed and joined with those of the benchmark. A hit
only proposes an offset, at which the whole item is then compared with the document. Replaced values
count there only if enough plain words agree and the slots are consistent: a value that the item
repeats is replaced in the same way each time, and two names don't become one. Case, punctuation and
spacing never matter to a literal match.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesake.llm.corpus import (
    broadcast_if_small,
    select_id_and_text,
    filter_by_row_keys,
    ensure_parallelism,
    row_key,
)
from namesake.operators.skew import skew_join
from namesake.runtime import pin

_NUMBER = "<number>"
_NAME = "<name>"
_UNIT = "<unit>"
_FORMS = ("words", "template")

# A word, a number with its separators, or one sign: a unit, or a Chinese or Japanese character.
_TOKEN = r"[a-zA-Z[\p{L}\p{M}&&[^\u3040-\u9fff]]]++|\p{N}++(?:[.,]\p{N}++)*+|[%°\p{Sc}\u3040-\u9fff]"
_CAPITALISED = r"^\p{Lu}\p{M}*\p{Ll}"
# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time and money, and then of speed, angle and proportion.
_UNITS = """
    mm cm m km millimeters centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    $ € £ ¥ cent cents dollar dollars euro euros yen rupee rupees
    mph kph ° degree degrees % percent
""".split()
# Words that are capitalised because they open a sentence, and are no names.
_SENTENCE_STARTERS = """
    a an the this that these those each every all some he she it they we you his her its their
    what which who when where why how if then there is are was were do does did can will
    in on at of for from to by with after before and but or find calculate compute solve given
""".split()


@dataclass(frozen=True)
class OverlapConfig:
    """How much of an item a document must hold.

    Windows of `window` tokens must cover `min_tokens` of the item, or all of a shorter one. An item
    of fewer than `min_item_tokens` would be found in any corpus, and is not looked for.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Per document: `doc_id`, `contaminated`, `n_items`, and evidence from its best covered item.

    `benchmark` has `item_id` and `text`. The evidence is `item_id`, `coverage` (the share of its
    tokens that were found) and `n_changed` (values that were replaced), all null in a clean
    document. Equal coverage goes to the lower `item_id`. Null and empty texts are clean on either
    side, an item that is listed twice counts once, and with no items every document is clean.
    """
    preferred = F.struct(
        (-F.col("coverage")).alias("gap"), "item_id", "coverage", "n_changed"
    )
    leaks = _find_leaks(documents, benchmark, overlap).groupBy("row_key")
    found = pin(
        leaks.agg(F.count("*").alias("n_items"), F.min(preferred).alias("best"))
    )
    rows = pin(
        select_id_and_text(documents).select("doc_id", row_key().alias("row_key"))
    )
    return skew_join(rows, found, ["row_key"], "left").select(
        "doc_id",
        F.isnotnull("best").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        "best.coverage",
        "best.n_changed",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """The rows that `find_contamination` calls clean."""
    leaking = _find_leaks(documents, benchmark, overlap).select("row_key").distinct()
    return filter_by_row_keys(documents, pin(leaking), "left_anti")


def _find_leaks(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """One row per document and item that it holds enough of."""

    def n_distinct(lists: str) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_set(lists))))

    aligned = _find_alignments(
        select_id_and_text(documents),
        pin(_prepare_benchmark_items(benchmark, overlap)),
        overlap,
    )
    return (
        _compare_alignments(aligned)
        .groupBy("row_key", "item", "item_id", "n_tokens")
        .agg(
            n_distinct("found").alias("n_found"),
            n_distinct("changed").alias("n_changed"),
        )
        .filter(F.col("n_found") >= F.least("n_tokens", F.lit(overlap.min_tokens)))
        .withColumn("coverage", F.col("n_found") / F.col("n_tokens"))
    )


def _find_alignments(
    texts: DataFrame, items: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Per offset with a hit: the item, and the document's tokens `now` and `now_kind` beside it."""

    def tokenised(some: DataFrame) -> DataFrame:
        return _canonicalize(
            ensure_parallelism(some).select(row_key().alias("row_key"), "text")
        )

    def beside_item(form: str) -> Column:
        # A place before the document's start or behind its end is null.
        places = F.sequence("offset", F.col("offset") + F.col("n_tokens") - 1)
        return F.transform(places, lambda place: F.get(form, place))

    seeds = pin(_item_windows(items, overlap))
    widths = seeds.agg(F.collect_set("width")).first()[0] or [overlap.window]
    hits = _document_windows(tokenised(texts), widths).join(
        broadcast_if_small(seeds), "hash"
    )
    offset = (F.col("start") - F.col("item_start")).alias("offset")
    candidates = pin(hits.select("row_key", "item", "n_tokens", offset).distinct())
    stretches = (
        tokenised(filter_by_row_keys(texts, candidates, "left_semi"))
        .join(broadcast_if_small(candidates), "row_key")
        .withColumns({"now": beside_item("words"), "now_kind": beside_item("template")})
        .select("row_key", "item", "now", "now_kind")
    )
    originals = items.withColumnsRenamed({"words": "was", "template": "kind"})
    return skew_join(stretches, originals, ["item"], keys_from=candidates)


def _compare_alignments(aligned: DataFrame) -> DataFrame:
    """Add the item's places that are `found` in an alignment, and its values that are `changed`."""
    width = F.col("width")

    def is_same(place: Column) -> Column:
        return F.get("was", place) == F.get("now", place)

    def is_alike(place: Column) -> Column:
        return is_same(place) | (F.get("kind", place) == F.get("now_kind", place))

    def covered_by(agrees: Callable[[Column], Column]) -> Column:
        starts = F.sequence(F.lit(0), F.col("n_tokens") - width)
        windows = F.transform(
            starts, lambda start: F.sequence(start, start + width - 1)
        )
        return F.array_distinct(
            F.flatten(F.filter(windows, lambda span: F.forall(span, agrees)))
        )

    def token_at(place: Column) -> Column:
        return F.struct(
            *(F.get(name, place).alias(name) for name in ("kind", "was", "now"))
        )

    slots = F.filter(
        F.transform("covered", token_at), lambda token: _is_placeholder(token.kind)
    )
    # Any list of numbers fits any other. Plain words tell a copy: half a window's worth in all, or
    # each one of an item that has fewer.
    n_plain = F.col("n_tokens") - F.size(F.filter("kind", _is_placeholder))
    least_plain = F.greatest(F.least(n_plain, width / 2), F.lit(1))
    is_anchored = F.size("covered") - F.size("slots") >= least_plain
    replaced = F.filter("slots", lambda slot: slot.was != slot.now).was
    is_copy = F.col("is_copy")
    return (
        aligned.withColumn("covered", covered_by(is_alike))
        .withColumn("slots", slots)
        .withColumn(
            "is_copy",
            is_anchored & _are_substitutions_consistent(F.array_distinct("slots")),
        )
        .withColumn(
            "found", F.when(is_copy, F.col("covered")).otherwise(covered_by(is_same))
        )
        .withColumn("changed", F.when(is_copy, replaced))
    )


def _is_placeholder(token: Column) -> Column:
    return token.isin(_NUMBER, _NAME, _UNIT)


def _are_substitutions_consistent(slots: Column) -> Column:
    """Whether the distinct slots give each old value one new one, and each new name one old."""
    names = F.filter(slots, lambda slot: slot.kind == _NAME)
    old = F.transform(slots, lambda slot: F.concat(slot.kind, slot.was))
    return (F.size(F.array_distinct(old)) == F.size(slots)) & (
        F.size(F.array_distinct(names.now)) == F.size(names)
    )


def _canonicalize(texts: DataFrame) -> DataFrame:
    """Replace `text` by its lower-cased `words` and its `template`, each also as hashes."""

    def typed(written: Column, word: Column) -> Column:
        is_name = (
            (written != word)
            & written.rlike(_CAPITALISED)
            & ~word.isin(_SENTENCE_STARTERS)
        )
        starts_with_digit = (word < ":") & (word >= "0")
        return (
            F.when(starts_with_digit | word.isin(_NUMBER_WORDS), _NUMBER)
            .when(word.isin(_UNITS), _UNIT)
            .when(is_name, _NAME)
            .otherwise(word)
        )

    def hashed(token: Column) -> Column:
        return F.xxhash64(token)

    return (
        texts.withColumn("written", F.regexp_extract_all("text", F.lit(_TOKEN), 0))
        .withColumn("words", F.transform("written", lambda word: F.lower(word)))
        .withColumn("template", F.zip_with("written", "words", typed))
        .withColumns({f"{form}_hashed": F.transform(form, hashed) for form in _FORMS})
        .drop("text", "written")
    )


def _window_hash(form: str, start: str, width: int) -> Column:
    # Spelled out token by token, this stays in generated code and copies nothing.
    window = (F.get(f"{form}_hashed", F.col(start) + offset) for offset in range(width))
    return F.xxhash64(F.lit(width if form == "words" else -width), *window)


def _document_windows(tokens: DataFrame, widths: list[int]) -> DataFrame:
    last_start = F.size("words") - min(widths)
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start))
    hashes = [_window_hash(form, "start", n) for n in widths for form in _FORMS]
    return (
        tokens.withColumn("start", F.explode(starts))
        .withColumn("hash", F.explode(F.array(*hashes)))
        .select("row_key", "start", "hash")
    )


def _prepare_benchmark_items(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """The tokens of each item that is looked for, and the `width` of its windows."""
    items = (
        select_id_and_text(benchmark, "item_id")
        .distinct()
        .withColumn("item", F.xxhash64("text"))
    )
    return (
        _canonicalize(items)
        .withColumn("n_tokens", F.size("words"))
        .filter(F.col("n_tokens") >= max(overlap.min_item_tokens, 1))
        .withColumn("width", F.least("n_tokens", F.lit(overlap.window)))
    )


def _item_windows(items: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """The windows that propose offsets: all literal ones, and templates with a slot and a word.

    A copy with replaced values must agree in a plain word, so it always holds one of these.
    """

    def own_hash(form: str) -> Column:
        widths = range(1, overlap.window + 1)
        return F.get(
            F.array(*(_window_hash(form, "item_start", n) for n in widths)), width - 1
        )

    width = F.col("width")
    is_literal = F.col("is_literal")
    n_slots = F.size(
        F.filter(F.slice("template", F.col("item_start") + 1, width), _is_placeholder)
    )
    return (
        items.withColumn(
            "item_start", F.explode(F.sequence(F.lit(0), F.col("n_tokens") - width))
        )
        .withColumn("is_literal", F.explode(F.array(F.lit(True), F.lit(False))))
        .filter(is_literal | n_slots.between(1, width - 1))
        .withColumn(
            "hash",
            F.when(is_literal, own_hash("words")).otherwise(own_hash("template")),
        )
        .select("hash", "item", "n_tokens", "width", "item_start")
    )
