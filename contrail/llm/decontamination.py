"""Find benchmark questions in documents, also when their numbers or names were changed.

Texts become templates: numbers, units and names turn into typed placeholders.
Windows of template words are hashed and joined, so "Mary has 5 apples" finds
"Peter has 7 apples". A capitalised word that begins a sentence may be a name or
not, so windows with one are hashed both ways. Every aligned placeholder then says which value replaced
which; a question asked anew replaces each value by one other throughout, while
chance matches do not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.frames import fresh, window_hashes

#: Template words in a window, and windows of a question that a document must share.
WIDTH, MIN_WINDOWS = 8, 5
#: Words of a window, apart from placeholders, below which it says too little to count.
MIN_WORDS = 4
#: Share of a question's slots that must hold their value's most frequent counterpart.
CONSISTENT = 0.8
#: Windows in one place, or all of the question's, that let equal numbers have different
#: counterparts: one number may play several roles.
LONG_RUN = 9
#: Rows of benchmark windows or text keys that are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1 << 17

UNITS = (
    "mm cm m km inch inches ft feet yard yards mile miles mg g kg lb lbs oz pounds ounces ml cl l litre litres liter liters "
    "gallon gallons s sec secs second seconds min mins minute minutes h hr hrs hour hours day days week weeks month months "
    "year years km/h mph kb mb gb tb dollar dollars cent cents euro euros percent"
).split()

# Private-use characters mark the type of a placeholder and join the parts of a number.
_NUMBER, _NAME, _UNIT, _POINT = "\ue000", "\ue001", "\ue002", "\ue003"
# Marks a capitalised word that may be a name; no word begins with the last character.
_FIRST, _END = "\ue004", "\ue005"


def slot_words(text: Column) -> Column:
    """The words of a text; those that fill a slot begin with the mark of its type.

    A name is a capitalised word inside a sentence, a unit a word after a number.
    Other capitalised words have a mark of their own.
    Each pattern begins with the one character that starts its match, so that the
    scan of a text rejects most positions at once.
    """
    out = F.regexp_replace(text, r"(\p{Lu}(?<=[\p{L}\p{N},;]\s\p{Lu})\p{Ll}+)", f" {_NAME}$1")
    out = F.regexp_replace(out, rf"(\p{{Lu}}(?<![\p{{L}}\p{{M}}\p{{N}}{_NAME}]\p{{Lu}})\p{{Ll}}+)", f"{_FIRST}$1")
    out = F.regexp_replace(out, r"(\p{N}++)(?:[.,:/](\p{N}++))?(?:[.,:/](\p{N}++))?", f" {_NUMBER}$1{_POINT}$2{_POINT}$3 ")
    out = F.regexp_replace(out, rf"({_NUMBER}[^ ]*+) \s?(?i)({'|'.join(sorted(UNITS, key=len, reverse=True))})(?![\p{{L}}\p{{N}}])", f"$1 {_UNIT}$2")
    out = F.regexp_replace(F.lower(out), rf"[^\p{{L}}\p{{M}}\p{{N}}{_NUMBER}-{_FIRST}]+", " ")
    return F.split(F.trim(out), " ")


def template(words: str, named: bool = False) -> Column:
    """Slot words with their values taken out; words that may be names are names if ``named``."""
    first = f"'{_NAME}'" if named else "substr(w, 2)"
    return F.expr(f"transform({words}, w -> if(w < '{_NUMBER}' or w >= '{_END}', w, if(w < '{_POINT}', left(w, 1), if(w >= '{_FIRST}', {first}, w))))")


def _windows(df: DataFrame, width: int, *keep: str) -> DataFrame:
    """``keep`` with ``at`` and ``hash`` of each window of ``width`` words of ``text``.

    Nothing else stands beside the windows: Spark copies such columns for each of them.
    """
    words = df.filter(F.col("text").isNotNull()).select(*keep, slot_words(F.col("text")).alias("words"))
    shapes = words.select(*keep, template("words").alias("plain"), template("words", named=True).alias("named"))
    # The second hash of a window is NULL where it equals the first.
    other = F.zip_with("_plain", "_named", lambda a, b: F.when(a != b, b))
    hashes = shapes.select(*keep, window_hashes("plain", width).alias("_plain"), window_hashes("named", width).alias("_named"))
    both = hashes.select(*keep, F.size("_plain").alias("_n"), F.concat("_plain", other).alias("_both"))
    return both.select(*keep, "_n", F.posexplode_outer("_both").alias("at", "hash")).filter("hash is not null").select(*keep, F.expr("at % _n").alias("at"), "hash")


def _with_words(windows: DataFrame, df: DataFrame, width: int, key: str, name: str) -> DataFrame:
    """``windows`` with the slot words of each in column ``name``; only texts that have one are read."""
    keys = windows.select(F.col(key).alias("_key")).distinct().checkpoint()
    if keys.count() <= BROADCAST_ROWS:
        keys = F.broadcast(keys)
    texts = (
        df.filter(F.col("text").isNotNull())
        .join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
        .select(F.col(key).alias("_key"), slot_words(F.col("text")).alias("_words"))
    )
    found = windows.join(texts, F.col(key).eqNullSafe(F.col("_key")))
    found = found.withColumn(name, F.slice("_words", F.col("at") + 1, width)).drop("_key", "_words")
    # Rows that share a key have several texts: keep the one that the window is from.
    return found.filter(F.col("hash").isin(F.xxhash64(template(name)), F.xxhash64(template(name, named=True))))


def _consistent(slots: Column) -> Column:
    """Whether enough slots hold the most frequent counterpart of their value."""
    pairs = F.transform(slots, lambda s: F.struct(s["asked"], s["window"]))
    times = F.transform(F.array_distinct(pairs), lambda p: F.struct(p["asked"].alias("asked"), F.size(F.filter(pairs, lambda q: q == p)).alias("n")))
    most = F.transform(F.array_distinct(times["asked"]), lambda v: F.array_max(F.filter(times, lambda t: t["asked"] == v)["n"]))
    agreed = F.aggregate(most, F.lit(0), lambda total, n: total + n)
    return agreed * 100 >= F.size(slots) * round(CONSISTENT * 100)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """``(key, item, n_windows, coverage, changed)``: the benchmark items that documents contain.

    ``coverage`` is the share of the item's windows found, ``changed`` whether some
    slot has another value than in the benchmark. NULL texts contain nothing, and an
    empty benchmark is in no document. An item of fewer than :data:`WIDTH` words is one
    window of its own length; with under :data:`MIN_WORDS` different ones it says too
    little to be found. Rows that share a key are judged together.
    """
    items = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text"))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    length = F.size(slot_words(F.col("text")))
    short = [r[0] for r in items.select(length.alias("n")).filter(F.col("n").between(MIN_WORDS, WIDTH - 1)).distinct().collect()]
    found = [_find(texts, items, WIDTH)] + [_find(texts, items.filter(length == n), n) for n in sorted(short)]
    return reduce(DataFrame.union, found).withColumnsRenamed({"key": key, "item": item})


def _find(texts: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """The result of :func:`find_leaks` for ``(key, text)`` and ``(item, text)`` rows and one window length."""
    is_slot = lambda w: (w >= _NUMBER) & (w < _POINT)
    may_be_name = lambda w: (w >= _FIRST) & (w < _END)
    value = lambda w: F.when(((w >= _NAME) & (w < _UNIT)) | may_be_name(w), F.substring(w, 2, 1 << 30)).otherwise(w)
    as_name = F.col("hash") != F.xxhash64(template("asked"))
    asked = (
        _with_words(_windows(items, width, "item").checkpoint(), items, width, "item", "asked")
        .filter(F.size(F.filter(F.array_distinct("asked"), lambda w: ~is_slot(w) & ~(as_name & may_be_name(w)))) >= MIN_WORDS)
        .select("item", F.col("at").alias("item_at"), "hash", "asked")
        .checkpoint()
    )
    # A large benchmark is joined by a shuffle of hashes; either way each text is read once.
    wanted = F.broadcast(asked) if asked.count() <= BROADCAST_ROWS else asked
    met = _windows(texts, width, "key").join(wanted, "hash").checkpoint()
    hits = _with_words(met, texts, width, "key", "window").select(
        "key", "item", "item_at", (F.col("at") - F.col("item_at")).alias("shift"),
        F.transform(
            # A word that may be a name and stayed the same is an ordinary word.
            F.filter(F.arrays_zip("asked", "window", F.sequence("item_at", F.col("item_at") + width - 1).alias("at")), lambda p: is_slot(p["asked"]) | (may_be_name(p["asked"]) & (value(p["asked"]) != value(p["window"])))),
            lambda p: F.struct(p["at"].alias("at"), value(p["asked"]).alias("asked"), value(p["window"]).alias("window")),
        ).alias("slots"),
    )
    sizes = asked.groupBy(F.col("item").alias("_item")).agg(F.countDistinct("item_at").alias("windows")).checkpoint()
    places = (
        hits.groupBy("key", "item", "shift")
        .agg(F.collect_set("item_at").alias("found"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
        .join(sizes, F.col("item").eqNullSafe(F.col("_item")))
        .withColumn("long", F.size("found") >= F.least(F.lit(LONG_RUN), F.col("windows")))
        .filter(_consistent(F.filter("slots", lambda s: ~(F.col("long") & s["asked"].startswith(_NUMBER)))))
    )
    return (
        places.groupBy("key", "item", "windows")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("found")))).alias("n_windows"),
            F.max(F.exists("slots", lambda p: p["asked"] != p["window"])).alias("changed"),
        )
        .filter(F.col("n_windows") >= F.least(F.lit(MIN_WINDOWS), F.col("windows")))
        .select("key", "item", "n_windows", (F.col("n_windows") / F.col("windows")).alias("coverage"), "changed")
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without those that contain a benchmark item; rows with a NULL key stay."""
    leaked, = fresh(docs, "_leaked")
    found = find_leaks(docs, benchmark, key).select(F.col(key).alias(leaked)).distinct()
    return docs.join(found, F.col(key) == F.col(leaked), "left_anti")
