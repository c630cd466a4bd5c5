"""Surrogates for personal data and secrets in text, with DataFrame functions alone.

E-mail addresses, phone numbers, payment cards, network addresses, secret keys and titled names
are found by pattern. Each distinct entity gets a replacement of the same type and format, drawn
from a keyed hash: with the same key it is the same everywhere (however the entity is written),
without the key it tells nothing. Surnames and numbers without their prefixes are replaced by themselves, so
"Mr. John Smith" and "Mr. Smith" stay one family, and a phone number is the same with and without
its country code. A dictionary of all entities is checked so that no two get the
same surrogate and none gets the name of a real one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.llm.scratch import stored

EDGE = r"(?<![\p{L}\p{N}])"
END = r"(?![\p{L}\p{N}])"
GAP = r"[^\p{L}\p{N}\n]{0,5}"
#: Types in order of precedence, each with its pattern. Those of numbers first look at one character, which
#: rules out most places before anything dearer is tried.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}][\p{L}\p{N}.-]*\.\p{L}{2,}",
    "secret": EDGE + r"(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,64}" + END,
    "card": "(?=[0-9])" + EDGE + rf"[0-9]{{4}}(?:[ -]?[0-9]{{4}}){{3}}" + END,
    "address": r"(?=[0-9])(?<![\p{L}\p{N}.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![\p{L}\p{N}]|\.[0-9])",
    "phone": "(?=[0-9+])(?:" + "|".join([rf"(?:(?<![\p{{L}}\p{{N}}+])\+[0-9]{{1,3}}{GAP}|{EDGE})[0-9]{{3}}{GAP}(?<![0-9])[0-9]{{3}}[^\p{{L}}\p{{N}}\n]{{1,5}}[0-9]{{4}}" + END,
        # international; then as written in France and Germany
        r"(?<![\p{L}\p{N}+])\+[1-9](?:[ ()./-]{0,3}[0-9]){8,14}" + END,
        EDGE + r"0[1-9](?:[ .-][0-9]{2}){4}" + END,
        EDGE + r"0[1-9][0-9]{1,3}(?: ?[/-] ?| )[0-9]{5,8}" + END,
    ]) + ")",
    "man": EDGE + r"(?:Mr\.?|Sir|Herrn?|Monsieur|Sr\.|Señor|Г-н) \p{Lu}[\p{L}'-]+(?: \p{Lu}[\p{L}'-]+)?",
    "woman": EDGE + r"(?:Mrs\.?|Ms\.?|Miss|Frau|Madame|Mme|Sra\.|Señora|Г-жа) \p{Lu}[\p{L}'-]+(?: \p{Lu}[\p{L}'-]+)?",
}
ANY = "|".join(PATTERNS.values())
#: Country codes of phone numbers: those of one and of two digits; all others have three.
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
#: What every entity holds; quick to look for, so most texts need no closer search.
HINT = "[0-9@MSHFГ](?:(?<=[0-9@])|r[s. ]|s[. ]|iss |me |adame |onsieur |ir |err|ra|eñor|-)"
#: First names by title's gender and script.
FIRST_NAMES = {
    ("man", "latin"): ["Adam", "Bruno", "David", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Paul", "Simon", "Tomas", "Victor"],
    ("woman", "latin"): ["Alba", "Clara", "Diana", "Emma", "Helena", "Irene", "Julia", "Laura", "Marta", "Nora", "Sofia", "Vera"],
    ("man", "cyrillic"): ["Антон", "Борис", "Виктор", "Иван", "Кирилл", "Павел"],
    ("woman", "cyrillic"): ["Анна", "Вера", "Ирина", "Мария", "Нина", "Ольга"],
}
#: What a titled name can be: a surname alone, or a man or woman with a first name.
NAMED = ["surname", "man", "woman"]
SYLLABLES = {
    "latin": ["bar", "cor", "dal", "fen", "gal", "hol", "kas", "lan", "mer", "nor", "pel", "ros", "sal", "tor", "ven", "wil"],
    "cyrillic": ["бар", "вол", "гор", "дал", "зор", "кас", "лан", "мер", "нов", "пол", "рос", "сол", "тор", "хол", "чер", "яр"],
}


def entity_type(surface: Column) -> Column:
    """The first type whose pattern covers the surface form; numbers of 16 digits are cards only if
    their check digit is right, else they are no personal data (null)."""
    digits = F.regexp_replace(surface, "[^0-9]", "")
    kinds = [F.when(surface.rlike(f"^(?:{p})$") & (F.call_function("luhn_check", digits) if kind == "card" else F.lit(True)), kind) for kind, p in PATTERNS.items()]
    return F.coalesce(*kinds)


def canonical(kind: Column, surface: Column) -> Column:
    """What different spellings of one entity share: digits of cards, those of phone numbers without
    country code and leading zeros, letters of addresses and keys without regard to case, a name without its title."""
    digits = F.regexp_replace(surface, "[^0-9]", "")
    return (
        F.when(kind == "card", digits)
        .when(kind == "phone", F.regexp_replace(F.regexp_replace(F.regexp_replace(surface, COUNTRY_CODE, ""), "[^0-9]", ""), "^0+", ""))
        .when(kind.isin("man", "woman"), F.lower(F.regexp_replace(surface, r"^\S+ ", "")))
        .otherwise(F.lower(surface))
    )


def number(digest: Column, place: int, below: int) -> Column:
    """A number from four hexadecimal digits of a digest; ``place`` is their index from 0."""
    return F.conv(F.substring(digest, place * 4 + 1, 4), 16, 10).cast("int") % below


def drawn(digest: Column, place: int, values: list[str]) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), number(digest, place, len(values)) + 1)


def refilled(shape: Column, digest: Column) -> Column:
    """``shape`` with each digit and lower-case letter replaced by one from the digest. Characters
    past the digest's 64 digits take it from the start again."""
    def character(c: Column, i: Column) -> Column:
        draw = F.conv(F.concat(F.substring(digest, 1, 0), F.substr(digest, i % 63 + 1, F.lit(2))), 16, 10).cast("int")
        return F.when(c.rlike("[0-9]"), (draw % 10).cast("string")).when(c.rlike(r"\p{L}"), F.char(draw % 26 + 97)).otherwise(c)

    return F.array_join(F.transform(F.split(shape, ""), character), "")


def surrogate(kind: Column, entity: Column, script: Column, attempt: Column, key: str) -> Column:
    """A replacement in canonical form; another for each ``attempt``. A man or woman gets another first name only."""
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, entity, attempt.cast("string")), 256)
    card = F.concat(F.lit("4"), F.substring(refilled(F.lit("0" * 14), digest), 1, 14))
    check = F.filter(F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: F.call_function("luhn_check", F.concat(card, d)))
    # addresses that no host has, until these run out
    first = F.when(attempt < 4, 240 + number(digest, 0, 15)).otherwise(1 + number(digest, 0, 223))
    # every attempt has one syllable or first name more to draw from, so that there are always enough
    families = [F.when((kind == "surname") & (script == s), F.array_join(F.slice(F.array(*[drawn(digest, i, values) for i in range(1, 15)]), 1, attempt + 3), "")) for s, values in SYLLABLES.items()]
    people = [
        F.when((kind == k) & (script == s), F.concat_ws(" ", F.array_join(F.slice(F.array(*[F.lower(drawn(digest, i, values)) for i in range(1, 15)]), 1, attempt + 1), "-"), F.substring_index(entity, " ", -1)))
        for (k, s), values in FIRST_NAMES.items()
    ]
    return (
        F.when(kind == "email", F.concat(refilled(F.substring_index(entity, "@", 1), digest), F.lit("@m"), F.substring(digest, 57, 8), F.lit(".example."), drawn(digest, 3, ["com", "net", "org"])))
        .when(kind == "secret", F.substring(F.concat(digest, digest), F.lit(1), F.length(entity)))
        .when(kind == "card", F.concat(card, check[0]))
        .when(kind == "address", F.concat_ws(".", first, number(digest, 1, 256), number(digest, 2, 256), number(digest, 3, 256)))
        .when(kind == "phone", F.left(F.concat(2 + number(digest, 8, 8), refilled(F.lit("0" * 14), digest)), F.length(entity)))
        .otherwise(F.coalesce(*families, *people))
    )


def rendered(kind: Column, surface: Column, replacement: Column) -> Column:
    """A canonical surrogate written the way its entity was: separators and country code of a
    number, a name's title, capitals."""
    characters = F.split(surface, "")
    n = F.length(F.regexp_replace(surface, "[^0-9]", ""))
    start = F.struct(F.lit("").alias("out"), (F.length(replacement) - n).alias("at"))

    def write(done: Column, c: Column) -> Column:
        here = done["at"] + 1
        digit = F.when(here > 0, F.substr(replacement, here, F.lit(1))).otherwise(c)
        return F.when(c.rlike("[0-9]"), F.struct(F.concat(done["out"], digit).alias("out"), here.alias("at"))).otherwise(F.struct(F.concat(done["out"], c).alias("out"), done["at"].alias("at")))

    new = (
        F.when(kind.isin("card", "phone"), F.aggregate(characters, start, write)["out"])
        .when(kind.isin(NAMED), F.concat(F.substring_index(surface, " ", 1), F.lit(" "), F.replace(F.initcap(F.replace(replacement, F.lit("-"), F.lit("- "))), F.lit("- "), F.lit("-"))))
        .otherwise(replacement)
    )
    return F.when((surface == F.upper(surface)) & (surface != F.lower(surface)), F.upper(new)).otherwise(new)


def surrogate_dictionary(surfaces: DataFrame, key: str) -> DataFrame:
    """From distinct surface forms (``surface``), each with its ``surrogate``.

    All entities draw at once. Of those that drew the same replacement the first keeps it; the
    others, and any that drew a real entity, draw again until none is left.
    """
    surface, kind, entity = F.col("surface"), F.col("kind"), F.col("entity")
    full, family = kind.isin("man", "woman"), F.substring_index("entity", " ", -1)
    forms = surfaces.withColumn("kind", entity_type(surface)).where(kind.isNotNull()).withColumn("entity", canonical(kind, surface))
    forms = stored(forms.withColumn("kind", F.when(full & ~entity.contains(" "), "surname").otherwise(kind)), "entities")
    families = forms.where(full).select(F.lit("surname").alias("kind"), family.alias("entity"))
    script = F.when(F.col("entity").rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    entities = forms.select("kind", "entity").unionByName(families).groupBy("kind", "entity").agg(F.lit(0).alias("attempt"))
    real = entities.select("kind", F.col("entity").alias("surrogate"))
    settled: list[DataFrame] = []
    pending = entities
    while True:
        draws = stored(pending.withColumn("surrogate", surrogate(kind, F.col("entity"), script, F.col("attempt"), key)), "surrogates")
        taken = reduce(DataFrame.unionByName, [real, *[s.select("kind", "surrogate") for s in settled]])
        first = draws.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")).join(taken, ["kind", "surrogate"], "left_anti")
        kept = draws.join(first, ["kind", "surrogate", "entity"], "left_semi")
        settled.append(kept)
        pending = stored(draws.join(first, ["kind", "surrogate", "entity"], "left_anti").select("kind", "entity", (F.col("attempt") + 1).alias("attempt")), "draw-again")
        if pending.isEmpty():
            break
    chosen = reduce(DataFrame.unionByName, settled).select("kind", "entity", "surrogate")
    found = forms.join(chosen, ["kind", "entity"])
    surnames = chosen.where(kind == "surname").select(entity.alias("__family"), F.col("surrogate").alias("__surname"))
    people = found.where(full).join(surnames, family == F.col("__family")).withColumn("surrogate", F.concat_ws(" ", F.substring_index("surrogate", " ", 1), "__surname"))
    return found.where(~full).unionByName(people.select(found.columns)).select("surface", rendered(kind, surface, F.col("surrogate")).alias("surrogate"))


def replace_private_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every detected entity in ``text`` replaced; other columns stay as they are.

    Null and empty texts stay. Rows are matched by the list of entities they hold, so repeated or
    missing ids do no harm, and only documents with entities are shuffled.
    """
    names = docs.columns
    text, found = F.col("text"), F.col("__found")
    holds = F.coalesce(F.when(text.rlike(HINT), text.rlike(ANY)), F.lit(False))
    marked = docs.where(holds).withColumn("__found", F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    lists = stored(marked.select(F.sha2(F.array_join(found, "\n"), 256).alias("__list"), found).groupBy("__list").agg(F.first(found).alias("__found")), "entity-lists")
    items = lists.select("__list", F.posexplode("__found").alias("place", "surface"))
    dictionary = surrogate_dictionary(items.select("surface").distinct(), key)
    new = F.struct("place", F.coalesce("surrogate", "surface").alias("new"))
    written = items.join(dictionary, "surface", "left").groupBy("__list").agg(F.sort_array(F.collect_list(new)).alias("__new"))
    between = F.split(text, ANY, -1)
    rebuilt = F.array_join(F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get(F.col("__new.new"), i), F.lit("")))), "")
    changed = marked.withColumn("__list", F.sha2(F.array_join(found, "\n"), 256)).join(written, "__list").withColumn("text", rebuilt).select(names)
    return docs.where(~holds).select(names).unionByName(changed)
