"""Find benchmark items in documents, also when their numbers, names or units were changed.

Texts become templates: each number, capitalised name and unit of measurement is
replaced by a placeholder of its type, other words are lower-cased and
stripped of marks. Windows of template words are joined by hash. Windows of a
document that lie along one item at the same shift belong together, and so do those at neighbouring shifts, as
a word more or less moves the rest of an item. They must fill its slots
consistently: equal values stay equal, while different ones may coincide.

Everything is built-in functions. To spare the join a row for each window of
the corpus, a window is looked up by its longest plain word, and its hash is only
computed where that word occurs beside the second longest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Units of measurement and money, as words and abbreviations.
UNITS = (
    "mm", "cm", "m", "km", "millimetre", "millimetres", "millimeter", "millimeters", "centimetre", "centimetres", "centimeter", "centimeters",
    "metre", "metres", "meter", "meters", "kilometre", "kilometres", "kilometer", "kilometers",
    "inch", "inches", "foot", "feet", "ft", "yard", "yards", "yd", "mile", "miles", "mph", "km/h", "kph",
    "mg", "g", "kg", "milligram", "milligrams", "gram", "grams", "kilogram", "kilograms", "kilo", "kilos",
    "ton", "tons", "tonne", "tonnes", "ounce", "ounces", "oz", "pound", "pounds", "lb", "lbs",
    "ml", "l", "millilitre", "millilitres", "milliliter", "milliliters", "litre", "litres", "liter", "liters", "pint", "pints", "gallon", "gallons",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years",
    "cent", "cents", "dollar", "dollars", "euro", "euros", "percent", "degree", "degrees",
)
SPACES = "[ \\t-\\r]+"
MARKS = "^[^\\p{L}\\p{N}]+|[^\\p{L}\\p{N}%]+$"
#: The space between two words of one name.
NAME_GAP = "(?<=(?:^| )[^\\p{L}\\p{N} ]{0,3}\\p{Lu}\\p{Ll}{1,40}) (?=\\p{Lu}\\p{Ll}+[^\\p{L}\\p{N} ]*(?: |$))"
#: Rows of benchmark windows that are sent to every executor; with more, Spark chooses the join.
BROADCAST_WINDOWS = 200_000


def template(word: Column) -> Column:
    """The word's placeholder (``<number>``, ``<unit>`` or ``<name>``), or the plain word in lower case."""
    bare = F.regexp_replace(word, MARKS, "")
    lower = F.lower(bare)
    return (
        F.when(bare.rlike("^[0-9][0-9.,:/]*%?$"), "<number>")
        .when(lower.isin(*UNITS), "<unit>")
        .when(bare.rlike("^\\p{Lu}\\p{Ll}+$"), "<name>")
        .otherwise(lower)
    )


def lookup_key(word: Column) -> Column:
    """Lower case without the marks that usually surround words: cheap, as every word of the corpus takes it."""
    return F.lower(F.btrim(word, F.lit('.,;:!?()[]"“”„«»…*')))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text.cast("string"), F.lit("")), SPACES), lambda w: w != "")


def _slots(words: Column, pattern: Column) -> Column:
    """Value of every placeholder, null at plain words. Each word of a name has the whole name as its value."""
    names = F.split(F.regexp_replace(F.array_join(words, " "), NAME_GAP, "\n"), " ")
    whole = F.flatten(F.transform(names, lambda w: F.array_repeat(w, F.size(F.split(w, "\n")))))
    return F.zip_with(whole, pattern, lambda w, t: F.when(t.startswith("<"), F.lower(F.regexp_replace(w, MARKS, ""))))


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Template windows of every item; an item with fewer words than ``window`` is one window.

    Windows without a plain word can't tell an item from other text and are left out.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), _words(F.col("text")).alias("item"))
    items = items.where("size(item) > 0").withColumn("whole", F.transform("item", template))
    items = items.withColumn("slots", _slots(F.col("item"), F.col("whole")))
    size = F.least(F.size("item"), F.lit(window))
    rows = items.select("*", F.explode(F.sequence(F.lit(0), F.size("item") - size)).alias("item_start"), size.alias("size"))
    rows = rows.withColumn("pattern", F.slice("whole", F.col("item_start") + 1, F.col("size")))
    plain = F.filter(F.transform("pattern", lambda t, i: F.struct(F.when(~t.startswith("<"), F.length(t)).alias("n"), i.alias("at"))), lambda x: x["n"] > 0)
    return (
        rows.withColumn("plain", F.sort_array(plain, asc=False)).withColumn("best", F.get("plain", F.lit(0)))
        .withColumn("second", F.coalesce(F.get("plain", F.lit(1)), "best"))
        .where("best is not null")
        .select(
            "item_id", "item_start", "size", F.col("best.at").alias("at"),
            lookup_key(F.element_at("item", F.col("item_start") + F.col("best.at") + 1)).alias("key"),
            F.col("second.at").alias("at_2"), lookup_key(F.element_at("item", F.col("item_start") + F.col("second.at") + 1)).alias("key_2"),
            F.xxhash64("pattern").alias("code"),
            F.slice("slots", F.col("item_start") + 1, F.col("size")).alias("item_slots"),
            (F.size("item") - F.col("size") + 1).alias("item_windows"),
        )
    )


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, share: float = 0.5) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: ``doc_id``, ``item_id``, ``first_word`` (where the item would begin in
    the document, counted in words; negative if its beginning is missing),
    ``n_windows`` matched and ``item_windows`` in all, ``reworded`` (whether any slot
    has another value, or words were added or left out). An item counts as found when at least ``share`` of its windows
    match with consistent slots, at one shift or at neighbouring ones. These may lie as far apart as
    windows may be missing: a word put in moves the rest by one, but breaks up to ``window - 1`` windows.

    Null or empty texts and items match nothing; a null doc_id or item_id is
    kept as a key of its own. Repeated rows count once. Other columns are ignored.
    """
    wanted = benchmark_windows(benchmark, window)
    if wanted.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    split = F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), SPACES)
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), split.alias("words")).select(
        "doc_id", "words", F.posexplode("words").alias("position", "word")
    )
    words = words.withColumn("key", lookup_key(F.col("word")))
    start = F.col("position") - F.col("at")
    beside = lookup_key(F.get("words", start + F.col("at_2"))) == F.col("key_2")
    found = words.join(wanted, "key").where((start >= 0) & (start + F.col("size") <= F.size("words")) & beside)
    # At most one row for each window of an item goes into a group, whatever the size of the corpus.
    # Words around a window tell where a name at its edge begins and ends.
    lead = F.least(start, F.lit(window))
    around = F.slice("words", start - lead + 1, lead + F.col("size") + window)
    near = F.struct("item_start", "code", "item_slots", around.alias("around"), lead.alias("lead"))
    # Cut out before grouping, or every row to be grouped would hold all words of its document.
    found = found.select("doc_id", "item_id", (start - F.col("item_start")).alias("first_word"), "item_windows", near.alias("near"))
    along = found.groupBy("doc_id", "item_id", "first_word").agg(F.collect_set("near").alias("windows"), F.max("item_windows").alias("item_windows"))
    piece = lambda w, x: F.slice(x, w["lead"] + 1, F.size(w["item_slots"]))
    same = F.filter("windows", lambda w: F.xxhash64(F.transform(piece(w, w["around"]), template)) == w["code"])
    along = along.withColumn("windows", same).withColumn("n_windows", F.size(F.array_distinct("windows.item_start")))
    slots = lambda w: F.arrays_zip(w["item_slots"].alias("a"), piece(w, _slots(w["around"], F.transform(w["around"], template))).alias("b"))
    pairs = F.array_distinct(F.flatten(F.transform("windows", lambda w: F.filter(slots(w), lambda x: x["a"].isNotNull()))))
    along = along.where("n_windows > 0").select("doc_id", "item_id", "first_word", "item_windows", F.array_distinct("windows.item_start").alias("starts"), pairs.alias("pairs"))
    # Shifts are divided by the reach of their item, as a frame has the same length for all.
    reach = F.greatest(F.floor((1 - share) * F.col("item_windows")), F.lit(1)) + 0.5
    frame = Window.partitionBy("doc_id", "item_id").orderBy(F.col("first_word") / reach).rangeBetween(0, 1)
    along = along.withColumn("run", F.sort_array(F.collect_list(F.struct("first_word", "starts", "pairs")).over(frame)))
    enough = lambda starts: F.size(F.array_distinct(F.flatten(starts))) >= share * F.col("item_windows")
    along = along.where(enough(F.col("run.starts")))
    runs = F.transform(F.sequence(F.lit(1), F.size("run")), lambda n: F.slice("run", 1, n))
    along = along.select("doc_id", "item_id", "item_windows", F.explode(runs).alias("run")).where(enough(F.col("run.starts")))
    along = along.withColumn("pairs", F.array_distinct(F.flatten("run.pairs"))).where(F.size(F.array_distinct("pairs.a")) == F.size("pairs"))
    begin = F.array_min(F.transform("run", lambda x: F.struct(F.array_min(x["starts"]).alias("start"), x["first_word"].alias("first_word"))))
    along = along.select(
        "doc_id", "item_id", begin["first_word"].alias("first_word"), F.size(F.array_distinct(F.flatten("run.starts"))).alias("n_windows"), "item_windows",
        ((F.size("run") > 1) | F.exists("pairs", lambda x: x["a"] != x["b"])).alias("reworded"), F.size("run").alias("shifts"),
    )
    best = F.max_by(F.struct("first_word", "n_windows", "item_windows", "reworded"), F.struct("n_windows", -F.col("shifts"), -F.col("first_word")))
    return along.groupBy("doc_id", "item_id").agg(best.alias("x")).select("doc_id", "item_id", "x.*")
