"""Keyed surrogates for personal data.

Detected e-mail addresses, telephone numbers, IP addresses, card and account numbers and
titled names are replaced by values of the same kind and format, derived from a secret key.
The same entity gets the same surrogate in every document, and different entities get
different ones: surrogates that collide with each other or with a real entity are drawn again.
Given names and surnames are entities of their own, and those found after a title are replaced
wherever the same document has them, with or without a title.

Everything here is DataFrame functions, so the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.storage import stored

_MALE = "Mr|Herr|Monsieur|Señor|Sr|Господин"
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"

_NAME = r"\p{Lu}(?:\p{L}+(?:['-]\p{L}{2,})*|(?:['-]\p{L}{2,})+)"
TITLED = rf"(?<!\p{{L}})(?:{_MALE}|{_FEMALE})\.? {_NAME}(?: {_NAME})?"

KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){0,8}\.\p{L}{2,24}",
    "ip": r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)",
    "phone": r"(?<!\d)(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)"
             r"|(?<![\d-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\d-])",
    "number": r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
}
UNNAMED = "|".join(f"(?:{p})" for p in KINDS.values())
ANY = f"{UNNAMED}|(?:{TITLED})"

# Given names are composed: a beginning, two syllables and an ending that fits the title's gender.
# With about a million names for each gender and script, two people rarely draw the same one.
BEGINNINGS = {
    "latin": "Ad Al Ar Bel Ber Cal Dar El Fal Gar Hel Il Jor Kar Lor Mar Mel Nor Or Per Ral Sel Tal Val Vin Wil".split(),
    "cyrillic": "Ад Ал Ан Бел Вал Гал Дар Ел Зар Ил Йор Кар Лар Мар Мел Нел Ол Пал Рал Сел Тал Фел Хел Эл Юл Яр".split(),
}
SYLLABLES = {
    "latin": [c + v for c in "bdfgklmnprstvz" for v in "aeiou"],
    "cyrillic": [c + v for c in "бдфгклмнпрствз" for v in "аеиоу"],
}
ENDINGS = {
    ("male", "latin"): ["n", "r", "s", "l", "rd", "nd", "lf", "rt", "ric", "ton"],
    ("female", "latin"): ["na", "la", "ra", "da", "ta", "sa", "nia", "lia", "ria", "ssa"],
    ("male", "cyrillic"): ["н", "р", "с", "л", "рд", "нт", "й", "рт", "мир", "слав"],
    ("female", "cyrillic"): ["на", "ла", "ра", "да", "та", "са", "ния", "лия", "рия", "сса"],
}
# A character is replaced by another of its own class.
_CLASSES = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
            "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ"]


def _draw(key: str, parts: list[Column], size: Column | int) -> Column:
    """A number from 0 below ``size`` that only the key's holder can foretell."""
    digest = F.sha2(F.concat_ws("\n", F.lit(key), *parts), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 12), 16, 10).cast("long"), F.lit(size) if isinstance(size, int) else size)


def _reshape(text: Column, key: str, entity: Column, turn: Column) -> Column:
    """Each letter or digit replaced by one of its class; everything else stays."""
    def other(c: Column, i: Column) -> Column:
        out = c
        for chars in _CLASSES:
            at = _draw(key, [entity, turn.cast("string"), i.cast("string")], len(chars)).cast("int")
            out = F.when(F.instr(F.lit(chars), c) > 0, F.substring(F.lit(chars), at + 1, F.lit(1))).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _surrogate(key: str) -> Column:
    entity, kind, turn = F.col("entity"), F.col("kind"), F.col("turn")
    turn_text = turn.cast("string")
    mailbox = F.concat(_reshape(F.substring_index(entity, "@", 1), key, entity, turn), F.lit("@"),
                       _reshape(F.regexp_extract(entity, r"@(.*)\.", 1), key, entity, turn), F.lit("."),
                       F.substring_index(entity, ".", -1))
    octets = F.concat_ws(".", *(( _draw(key, [entity, turn_text, F.lit(str(i))], 254) + 1).cast("string") for i in range(4)))
    parts = F.create_map(*(x for (gender, script), endings in ENDINGS.items() for x in (
        F.lit(f"{gender} {script}"), F.lit([BEGINNINGS[script], SYLLABLES[script], SYLLABLES[script], endings]))))
    script = F.when(entity.rlike(r"^\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    given = F.array_join(F.transform(parts[F.concat_ws(" ", kind, script)], lambda options, i: F.element_at(
        options, (_draw(key, [entity, turn_text, i.cast("string")], F.size(options)) + 1).cast("int"))), "")
    drawn = (F.when(kind == "email", mailbox).when(kind == "ip", octets)
             .when(kind.isin("male", "female"), given).otherwise(_reshape(entity, key, entity, turn)))
    # A format with too few values for its entities is left after some turns.
    return F.when(turn < 12, drawn).otherwise(F.concat(drawn, turn_text))


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity`` and ``surrogate`` for distinct (``entity``, ``kind``), with no surrogate used twice or real."""
    settled = None
    open_rows = entities.withColumn("turn", F.lit(0))
    while True:
        drawn = stored(open_rows.withColumn("surrogate", _surrogate(key)), "drawn_surrogates")
        # The smallest entity keeps a surrogate that several have drawn.
        first = drawn.groupBy("surrogate").agg(F.min("entity").alias("owner"))
        taken = entities.select(F.col("entity").alias("surrogate"))
        if settled is not None:
            taken = taken.union(settled.select("surrogate"))
        free = first.join(taken, "surrogate", "left_anti").withColumnRenamed("owner", "entity")
        kept = drawn.select("entity", "surrogate").join(free, ["entity", "surrogate"], "left_semi")
        settled = stored(kept if settled is None else settled.union(kept), "surrogates")
        open_rows = drawn.join(settled, "entity", "left_anti").select("entity", "kind", (F.col("turn") + 1).alias("turn"))
        if open_rows.isEmpty():
            return settled


def _titled_names(text: Column) -> Column:
    """``word`` and ``role`` (male or female given name, or surname) of all names after a title."""
    def parts(mention: Column) -> Column:
        words = F.split(mention, " ")
        gender = F.when(mention.rlike(rf"^(?:{_FEMALE})\b"), "female").otherwise("male")
        surname = F.struct(F.element_at(words, -1).alias("word"), F.lit("surname").alias("role"))
        given = F.struct(F.element_at(words, 2).alias("word"), gender.alias("role"))
        return F.when(F.size(words) > 2, F.array(given, surname)).otherwise(F.array(surname))

    return F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TITLED), F.lit(0)), parts)))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ``text`` with surrogates in place of personal data, and ``n_replaced``.

    A null text stays null. Repeated rows are treated alike and all kept; other columns are
    left out. ``key`` is secret: with it, the same entity gets the same surrogate in later runs,
    unless other entities there have drawn that one too.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    has_any = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    found = source.where(has_any).withColumn("names", _titled_names(F.col("text")))
    # In falling order a name comes before those it begins with.
    names = F.array_join(F.sort_array(F.col("names.word"), asc=False), "|")
    found = found.withColumn("pattern", F.when(F.size("names") == 0, UNNAMED).otherwise(
        F.concat(F.lit(rf"{UNNAMED}|(?<!\p{{L}})(?:"), names, F.lit(r")(?!\p{L})"))))
    found = found.withColumn("found", F.regexp_extract_all("text", "pattern", F.lit(0)))
    found = found.withColumn("gaps", F.split("text", F.col("pattern"), -1)).drop("text", "pattern")
    # Addresses are the same in upper and lower case.
    found = found.withColumn("found", F.transform("found", lambda x: F.when(F.contains(x, F.lit("@")), F.lower(x)).otherwise(x)))
    found = stored(found.withColumn("list", F.xxhash64("found")), "personal_data")

    kind = F.lit(None).cast("string")
    for name, pattern in reversed(KINDS.items()):
        kind = F.when(F.col("entity").rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    lists = found.select("id", "list", "found").dropDuplicates(["id", "list"])
    mentions = lists.select("id", "list", F.posexplode("found").alias("n", "entity"))
    roles = found.select(F.explode("names").alias("name")).groupBy(F.col("name.word").alias("entity")).agg(F.min("name.role").alias("role"))
    entities = mentions.select("entity").distinct().join(roles, "entity", "left")
    entities = stored(entities.select("entity", F.coalesce("role", kind, F.lit("number")).alias("kind")), "entities")
    surrogates = draw_surrogates(entities, key)
    # One list of surrogates per text, in the order of its entities.
    new = (mentions.join(surrogates, "entity").groupBy(F.col("id").alias("new_id"), F.col("list").alias("new_list"))
           .agg(F.transform(F.array_sort(F.collect_list(F.struct("n", "surrogate"))), lambda s: s["surrogate"]).alias("new")))
    joined = found.select("id", "found", "gaps", "list").join(
        stored(new, "surrogate_lists"), F.col("id").eqNullSafe(F.col("new_id")) & (F.col("list") == F.col("new_list")))
    pieces = F.zip_with("gaps", "new", lambda gap, s: F.concat(gap, F.coalesce(s, F.lit(""))))
    # A given name and the surname after it are one mention.
    is_name = F.transform("found", lambda x: ~x.rlike(r"[@\d]"))
    after_name = F.filter(F.arrays_zip(F.slice("gaps", 2, F.size("found") - 1).alias("gap"), F.slice(is_name, 2, F.size("found")).alias("name"),
                                       F.slice(is_name, 1, F.size("found") - 1).alias("before")),
                          lambda x: (x["gap"] == " ") & x["name"] & x["before"])
    changed = joined.select("id", F.array_join(pieces, "").alias("text"), (F.size("new") - F.size(after_name)).cast("long").alias("n_replaced"))
    # Texts without personal data never leave the place where they are read.
    same = source.where(~has_any).withColumn("n_replaced", F.lit(0).cast("long"))
    return same.union(changed).select(F.col("id").alias(id_col), F.col("text").alias(text_col), "n_replaced")
