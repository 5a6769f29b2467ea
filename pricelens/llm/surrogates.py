"""Replacement of personal data and secrets by keyed surrogates.

Detected entities get a made-up value of the same type and format: digits stay
digits, card numbers keep their check digit, names keep gender and script. A
surrogate depends only on the key, the type and the entity, so every mention of
an entity gets the same one. Names are found after a title, and each of their words
then also wherever else it stands in the same text. Surrogates that two entities share, or that are
themselves entities of the corpus, are drawn again until all are distinct. Where a
format has too few values for that, surrogates grow longer after some draws.

Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.llm.shared import written

MALE = "Mr|Mister|Herr|Monsieur|Señor|Sr|Don|господин|г-н"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Doña|госпожа|г-жа"
ANY = "Dr|Dra|Doctor|Doctora|Docteur|Doktor|Prof|Professor|Professeur|Profesor|Profesora|доктор|профессор"
TITLE = rf"(?:{FEMALE}|{MALE}|{ANY})\.?\s"

# A word of a name, without the ending 's.
WORD = r"\p{Lu}(?:(?!'s?(?!\p{L}))[\p{L}'-])+"

# The first pattern that fits at a position wins.
PATTERNS = {
    "email": r"[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8}",
    "ip": r"(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}-\d{3}-\d{4})(?!\w)"
    # National numbers: French, German and Spanish layouts.
    r"|(?:0[1-9](?:[ .-]\d{2}){4}|0[1-9]\d{1,4}(?: ?[/-] ?| )\d{3,8}(?:[ -]\d{2,5}){0,2}|[679]\d{2}(?:(?:[ -]\d{3}){2}|(?:[ -]\d{2}){3}))(?![ -]?\d|\w)",
    # Social security numbers, and Spanish identity numbers with their check letter.
    "identity": r"(?:\d{3}-\d{2}-\d{4}|(?:\d{8}|[XYZ]-?\d{7})-?[A-HJ-NP-TV-Z])(?![\w-])",
    "card": r"\d(?:[ -]?\d){12,18}(?!\w)",
    "cloud_key": r"(?:AKIA|ASIA)[0-9A-Z]{16}(?!\w)",
    "secret": r"""(?i:password|passwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}["']?[^\s"']{6,}""",
    "name": rf"{TITLE}(?!{TITLE}){WORD}(?:\s{WORD})?",
}
ENTITY = r"(?<![\w.+@-])(?:" + "|".join(PATTERNS.values()) + ")"
# Cheap sign that a text may hold any of them.
HINT = rf"[@0-9]|(?i:password|passwd|secret|token|key)|{TITLE}"

LATIN = ["ba", "be", "da", "do", "ka", "ke", "la", "lo", "ma", "mi", "na", "no", "ra", "ri", "sa", "ve"]
CYRILLIC = ["ба", "бе", "да", "до", "ка", "ке", "ла", "ло", "ма", "ми", "на", "но", "ра", "ри", "са", "ве"]


def _quoted(pattern: str) -> str:
    return "r'" + pattern.replace("'", r"\x27") + "'"


def _kind() -> str:
    cases = " ".join(f"when rlike(m, {_quoted('^(?:' + p + ')$')}) then '{k}'" for k, p in PATTERNS.items())
    return f"case {cases} else 'secret' end"


# Each match becomes parts (kind, value); parts of kind 'text' stay as they are.
LABEL = _quoted(r"""^[^=:]+[=:]\s*["']?""")
PARTS = rf"""flatten(transform(transform(found, m -> named_struct('kind', {_kind()}, 'm', m)), e -> case
    when e.kind = 'secret' then array(
        named_struct('kind', 'text', 'value', regexp_extract(e.m, {LABEL}, 0)),
        named_struct('kind', 'secret', 'value', regexp_replace(e.m, {LABEL}, '')))
    when e.kind = 'name' then transform(split(e.m, r'(?<=\s)|(?=\s)'), (w, i) -> named_struct('kind',
        case when i = 0 or i % 2 = 1 then 'text' when i = 2 and size(split(e.m, r'\s')) = 3
             then case when rlike(e.m, {_quoted(f"^(?:{MALE})" + r"[.]?\s")}) then 'male_name'
                       when rlike(e.m, {_quoted(f"^(?:{FEMALE})" + r"[.]?\s")}) then 'female_name' else 'first_name' end
             else 'surname' end, 'value', w))
    else array(named_struct('kind', e.kind, 'value', e.m)) end))"""

# The words of all names found in a text, and the pattern that also finds them without a title.
PEOPLE = f"filter({PARTS}, p -> p.kind in ('male_name', 'female_name', 'first_name', 'surname'))"
# A word of a name stands for one person in a text, whatever title precedes it there.
ONE_KIND = """if(kind not in ('male_name', 'female_name', 'first_name', 'surname'), kind, coalesce(
    get(filter(people, p -> p.value = value and p.kind in ('male_name', 'female_name')), 0).kind,
    get(filter(people, p -> p.value = value and p.kind = 'first_name'), 0).kind, kind))"""
WITH_PEOPLE = f"""concat({_quoted(ENTITY)}, if(size(people) = 0, '', concat(r'|(?<![\\p{{L}}\\p{{N}}_])(?:',
    array_join(array_distinct(transform(people, p -> p.value)), '|'), r')(?![\\p{{L}}\\p{{N}}_])')))"""

# Two hex digits of the keyed hash per character, as a number.
_PICK = "int(conv(substring(hashed, int(2 * (i % 63)) + 1, 2), 16, 10))"


def _scrambled(value: str, digit: str = f"{_PICK} % 10") -> str:
    """Characters replaced by others of their kind; hexadecimal text stays hexadecimal."""
    letters = f"{_PICK} % if(rlike({value}, '^[0-9a-fA-F]+$'), 6, 26)"
    return f"""array_join(transform(split({value}, ''), (c, i) -> case when c between '0' and '9' then string({digit})
        when c between 'a' and 'z' then char(97 + {letters}) when c between 'A' and 'Z' then char(65 + {letters})
        when rlike(c, r'\\p{{L}}') then char(97 + {letters}) else c end), '')"""


def _luhn(value: str) -> str:
    return f"""aggregate(transform(reverse(split(regexp_replace({value}, r'\\D', ''), '')), (c, i) ->
        if(i % 2 = 1, int(c) * 2 - if(int(c) > 4, 9, 0), int(c))), 0, (a, b) -> a + b)"""


def _name(ending: str) -> str:
    def made(syllables: list[str], endings: str) -> str:
        listed = "array(" + ", ".join(f"'{s}'" for s in syllables) + ")"
        return f"""concat(array_join(transform(sequence(1, 4 + attempt), i ->
            element_at({listed}, int(conv(substring(hashed, int(i), 1), 16, 10)) + 1)), ''), '{endings}')"""
    latin, cyrillic = {"male": ("n", "н"), "female": ("lia", "лия"), "any": ("r", "в")}[ending]
    return f"""concat(initcap(if(rlike(value, r'\\p{{IsCyrillic}}'), {made(CYRILLIC, cyrillic)}, {made(LATIN, latin)})), regexp_extract(value, r'\\s*$', 0))"""


# Digits added after every eighth draw, so that short formats never run out of values.
LONGER = "translate(substring(hashed, 65, int(attempt div 8)), 'abcdef', '234567')"

SURROGATE = f"""case kind
    when 'email' then concat({_scrambled("split(value, '@')[0]")}, {LONGER}, '@', {_scrambled("split(split(value, '@')[1], '[.]')[0]")},
        '.example.', element_at(array('com', 'net', 'org'), int(conv(substring(hashed, 127, 2), 16, 10)) % 3 + 1))
    when 'ip' then array_join(transform(split(value, '[.]'), (o, i) -> string(int(conv(substring(hashed, int(4 * i) + 1, 4), 16, 10)) % 254 + 1)), '.')
    when 'phone' then concat(regexp_extract(value, r'^(?:[+][0-9]+(?=[ .(-])|0)?', 0),
        {_scrambled("regexp_replace(value, r'^(?:[+][0-9]+(?=[ .(-])|0)', '')", f"{_PICK} % 8 + 2")}, {LONGER})
    when 'card' then concat(substring(value, 1, 1), {_scrambled("substring(value, 2)")})
    when 'cloud_key' then concat(substring(value, 1, 4), {_scrambled("substring(value, 5)")})
    when 'male_name' then {_name('male')} when 'female_name' then {_name('female')} when 'surname' then {_name('any')} when 'first_name' then {_name('any')}
    else concat({_scrambled('value')}, {LONGER}) end"""
# The last digit is shifted so that the check sum is as right or wrong as the original's.
CHECKED = f"""if(kind = 'card', concat(substring(surrogate, 1, length(surrogate) - 1),
    string(pmod(int(right(surrogate, 1)) - {_luhn('surrogate')} + {_luhn('value')}, 10))), surrogate)"""


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """One distinct surrogate for each distinct (kind, value)."""
    drawn = written(entities.select("kind", "value").distinct().withColumn("attempt", F.lit(0)), "entities")
    while True:
        drawn = written(drawn.select("kind", "value", "attempt")
                        .withColumn("hashed", F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", F.trim("value"), "attempt"), 512))
                        .withColumn("surrogate", F.expr(SURROGATE)).withColumn("surrogate", F.expr(CHECKED)).drop("hashed"), "surrogates")
        real = drawn.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("attempt", "value"))
        judged = written(drawn.withColumn("place", first).join(real, ["kind", "surrogate"], "left")
                         .withColumn("clash", (F.col("place") > 1) | F.col("real").isNotNull()), "judged")
        if judged.where("clash").isEmpty():
            return drawn.select("kind", "value", "surrogate")
        drawn = judged.withColumn("attempt", F.col("attempt") + F.col("clash").cast("int"))


def replace_entities(documents: DataFrame, key: str, salts: int = 16) -> DataFrame:
    """Replace entities in text and add n_replaced; all other columns stay as they are.

    Covers e-mail and IPv4 addresses, phone, card and identity numbers, cloud keys,
    values of passwords and tokens, and all mentions of people named with a title. Null texts stay null.
    ``salts`` spreads the mentions of a frequent entity over that many tasks.
    """
    columns = documents.columns
    held = F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(ENTITY), F.lit(False))
    named = (documents.where(held).select(F.struct(*columns).alias("row"), F.expr(f"regexp_extract_all(text, {_quoted(ENTITY)}, 0)").alias("found"))
             .withColumn("people", F.expr(PEOPLE)).withColumn("pattern", F.expr(WITH_PEOPLE)))
    hits = written(named.select(
        "row", F.monotonically_increasing_id().alias("row_id"), "people",
        F.expr("split(row.text, pattern, -1)").alias("gaps"), F.expr("regexp_extract_all(row.text, pattern, 0)").alias("found")), "texts-with-entities")
    # Parts keep their match, so that a text is its gaps and matches in turn.
    mentions = (hits.select("row_id", "people", F.posexplode("found").alias("place", "match"))
                .select("row_id", "place", "people", F.expr("filter(people, p -> p.value = match)").alias("person"), F.array("match").alias("found"))
                .select("row_id", "place", "people", F.posexplode(F.expr(f"if(size(person) > 0, slice(person, 1, 1), {PARTS})")).alias("part", "entity"))
                .select("row_id", "place", "people", "part", "entity.kind", "entity.value")
                .select("row_id", "place", "part", F.expr(ONE_KIND).alias("kind"), "value"))
    table = surrogate_table(mentions.where("kind <> 'text'"), key)
    salted = table.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    replaced = (mentions.withColumn("salt", F.expr(f"int(pmod(xxhash64(row_id), {salts}))"))
                .join(salted, ["kind", "value", "salt"], "left")
                .groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("place", "part", F.coalesce("surrogate", "value").alias("value")))).alias("parts")))
    rebuilt = """array_join(transform(gaps, (gap, i) -> concat(gap, array_join(transform(filter(parts, p -> p.place = i), p -> p.value), ''))), '')"""
    changed = hits.join(replaced, "row_id").select(
        *[F.expr(rebuilt).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns if c != "n_replaced"], F.size("found").alias("n_replaced"))
    return documents.where(~held).drop("n_replaced").withColumn("n_replaced", F.lit(0)).unionByName(changed)
