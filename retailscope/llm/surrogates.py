"""Replacing personal data and secrets by surrogates.

Detected entities (e-mail and IP addresses, phone, card and account numbers,
secrets, names after a title) get keyed replacements of the same kind: digits
stay digits, letters keep script and case, names keep title and gender, card
numbers their check digit, e-mail addresses of one domain a common domain.

What is replaced are references: a surname, a given name, the digits of a number.
"Mrs. Anna Smith" and "Mrs Smith" share a surname, (663) 555-6869 and 663-555-6869
a number, so they still belong together afterwards. Once a text gives a name with its title, the
name is also found without one in that text.

Equal references get equal surrogates in the whole corpus, and different ones
different surrogates: each proposal is checked against all others and against
all references that occur, and a reference that loses tries again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from retailscope.llm.arrow import text_chunks, with_columns
from retailscope.llm.text import read_table
from retailscope.sources import storage

#: Titles before a name, by gender; n stands for any.
TITLES = {
    "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Κυρία"),
    "m": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Κύριος"),
    "n": ("Dr", "Prof"),
}
#: Names are put together from a beginning, one middle or more, and an ending that fits script and gender.
_GIVEN_LATIN = "Al An Bel Cal Cor Dan El Fel Il Jan Jul Kar Lor Mar Mel Nat Or Pat Ros Sam Sil Tam Val Viv", "a e i o an en in er el il"
_GIVEN_CYRILLIC = "Ал Ан Вал Гал Дар Ел Зин Ир Кат Лар Мар Нат Ол Пол Там", "а е и о ар ер ин ал"
_GIVEN_GREEK = "Αγγ Αλ Αν Βασ Δημ Ελ Ειρ Κατ Μαρ Νικ Σοφ Χρ", "α ε ι ο αν ελ ιλ"
NAMES = {
    ("latin", "f"): (*_GIVEN_LATIN, "a na lia ria tta ssa line nne"),
    ("latin", "m"): (*_GIVEN_LATIN, "o n us rt ld s k nd"),
    ("latin", "n"): (*_GIVEN_LATIN, "e is y x"),
    ("cyrillic", "f"): (*_GIVEN_CYRILLIC, "на ша ия ра ля"),
    ("cyrillic", "m"): (*_GIVEN_CYRILLIC, "н р слав мир й"),
    ("cyrillic", "n"): (*_GIVEN_CYRILLIC, "ня ша"),
    ("greek", "f"): (*_GIVEN_GREEK, "να ία ρα λη"),
    ("greek", "m"): (*_GIVEN_GREEK, "νος ρος λης ας"),
    ("greek", "n"): (*_GIVEN_GREEK, "νι λι"),
    ("latin", "surname"): (
        "Al Bar Bren Cal Dal Del Dor El Fal Fen Gar Gil Hal Har Hol Kel Kir Lan Lin Mal Mar Mel Mor Nor Or Pel Ran Ros Sel Tal Tor Ul Val Wal Wen Zel",
        "a e i o an en in on ar er or al el il am em and end ind ast est ist att ett",
        "berg dale by man ner ley ton son well ford ris sen dorf rick wood vik mond lin ski",
    ),
    ("cyrillic", "surname"): ("Бел Вол Гор Дол Жук Зим Кол Лес Мар Нов Пет Род Сав Тар Фед", "а е и о ар ер ин он ав ел", "енко ук юк ян ко ых"),
    ("greek", "surname"): ("Αλεξ Βασ Γεωρ Δημ Ζαχ Θεοδ Καλ Λαμπ Μαρ Νικ Παπ Σταυρ", "α ι ο αν εν ιλ ορ αδ", "ίου έλη άκη ίδη έα"),
}
ALPHABETS = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя", "greek": "αβγδεζηθικλμνξοπρστυφχψω"}

_TITLE = "|".join(t for group in TITLES.values() for t in group)
_NAME = r"\p{Lu}[\p{Ll}'’-]++"
# A label in any case, its closing quote if it has one, and the sign before the value.
_SIGN = r"[\"']? {0,2}[=:] {0,2}"
_QUOTED = rf"(?<=(?i:token|key|secret|password|passwd){_SIGN}[\"'])[^\"'\s]{{6,}}+(?=[\"'])"
# Without quotes, any value of a password counts, but no function call. Other labels also stand before plain
# words ("the key: patience"), so their values need a digit or the length of a generated secret.
_KEY = r"(?i:token|secret|(?<!\p{L})key|(?:api|access|auth|private)key)|Key"
_BARE = (
    rf"(?:(?<=(?i:password|passwd){_SIGN})(?=[^\"'\s\p{{L}}\p{{N}}]*+[\p{{L}}\p{{N}}])"
    rf"|(?<=(?:{_KEY}){_SIGN})(?=[^\"'\s0-9]*+[0-9]|[A-Za-z+/=-]{{20}}))"
    r"(?![\p{L}_.]++[(\[])[^\"'\s]{6,}?(?=[.,;:!?)\]}>]{0,3}+(?:[\s\"'<]|\z)|[&,;][\w.-]{1,40}[=:])"
)
#: Patterns in order of preference. Each match contains what one of HINTS looks for.
PATTERNS = (
    # The domain is one character class: a repeated group would take a stack frame for each of its dots.
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}][\p{L}\p{N}._%+-]*+@(?=[\p{L}\p{N}-]++\.[\p{L}\p{N}-])[\p{L}\p{N}.-]*[\p{L}\p{N}-]",
    rf"(?<=[=:\"' ])(?<=[=:] {{0,2}}[\"']?)(?:{_QUOTED}|{_BARE})",
    r"(?<![\p{L}\p{N}])(?=[a-fA-F]{0,31}[0-9])[0-9a-fA-F]{32,}+(?![\p{L}\p{N}])",
    r"(?<![\p{L}\p{N}])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])",
    r"(?<![\p{L}\p{N}])[0-9](?:[ -]?[0-9]){12,18}(?![\p{L}\p{N}])",
    r"(?<![\p{L}\p{N}])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{L}\p{N}-])",
    r"(?<![\p{L}\p{N}])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}(?![\p{L}\p{N}])",
    r"(?<![\p{L}\p{N}])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\p{L}\p{N}])",
    rf"(?<![\p{{L}}\p{{N}}])(?:{_TITLE})\.? {_NAME}(?: {_NAME})?",
)
ENTITY = "|".join(PATTERNS)
#: Ends the kind of a reference, and the title of a name that stands without it in the text.
_MARK = "\x00"
_TITLED = rf"(?P<title>{_TITLE})(?P<gap>\.? {_MARK}?)(?P<name>[^\W\d_][^\d{_MARK}]*?)(?P<owns>['’]s)?"
_INITIALS = "".join(sorted({t[0] for group in TITLES.values() for t in group}))
HINTS = ("[@0-9]", rf"[=:](?<=(?i:token|key|secret|password|passwd)[\"']? {{0,2}}[=:])", rf"(?=[{_INITIALS}])(?:{_TITLE})\.? \p{{Lu}}")


class _Draws:
    """Reproducible choices that depend on the key and a seed text."""

    def __init__(self, key: bytes, seed: str):
        digest = hashlib.blake2b(seed.encode("utf-8", "surrogatepass"), key=key).digest()
        self.key, self.seed, self.held, self.block = key, digest, b"", 0

    def pick(self, options):
        if len(self.held) < 4:
            self.held = hashlib.blake2b(self.seed, key=self.key, salt=self.block.to_bytes(8, "big")).digest()
            self.block += 1
        number, self.held = int.from_bytes(self.held[:4], "big"), self.held[4:]
        return options[number % len(options)]


def _script(text: str) -> str:
    if re.search("[Ѐ-ӿ]", text):
        return "cyrillic"
    return "greek" if re.search("[Ͱ-Ͽἀ-῿]", text) else "latin"


def _same_format(text: str, draws: _Draws) -> str:
    out = []
    for c in text:
        if c.isdecimal():
            out.append(draws.pick("0123456789"))
        elif c.isalpha():
            letter = draws.pick(ALPHABETS[_script(c)])
            out.append(letter.upper() if c.isupper() else letter)
        else:
            out.append(c)
    return "".join(out)


def _check_sum(digits: str) -> int:
    """The Luhn sum modulo 10; 0 for valid card numbers."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def references(entity: str) -> list[str]:
    """What an entity refers to: its given name and surname, the digits of a number, or else the entity itself."""
    if titled := re.fullmatch(_TITLED, entity):
        title, name = titled["title"], titled["name"].split(" ")
        gender = next(g for g, titles in TITLES.items() if title in titles)
        return [gender + _MARK + given for given in name[:-1]] + ["surname" + _MARK + name[-1]]
    return [_national(entity)[1]]


def _national(entity: str) -> tuple[str, str]:
    """The country code of a number, if it has one, and the digits after it; other entities as they are."""
    country, number = re.match(r"(\+\d{1,3}(?=[ .(-]))?(.*)", entity, re.DOTALL).groups()
    spaced = re.fullmatch(r"[\d ().-]{7,}", number) and not re.fullmatch(r"(\d{1,3}\.){3}\d{1,3}", number)
    return (country or "", re.sub(r"\D", "", number)) if spaced else ("", entity)


def rewrite(entity: str, surrogates: list[str]) -> str:
    """The entity with its references replaced, in its own format."""
    if titled := re.fullmatch(_TITLED, entity):
        name = " ".join(s.rpartition(_MARK)[2] for s in surrogates)
        title = "" if titled["gap"].endswith(_MARK) else titled["title"] + titled["gap"]
        return title + name + (titled["owns"] or "")
    country, digits = _national(entity)
    if digits == entity:
        return surrogates[0]
    given = iter(surrogates[0])
    spelled = "".join(next(given) if c.isdecimal() else c for c in entity[len(country) :])
    return country + spelled + "".join(given)


def propose(reference: str, key: bytes, attempt: int) -> str:
    """A surrogate of the reference's kind; later attempts give other ones, and longer ones after the eighth."""
    draws = _Draws(key, f"{attempt} {reference}")
    longer = max(0, attempt - 8)
    kind, _, name = reference.rpartition(_MARK)
    if kind:
        first, middle, last = (part.split(" ") for part in NAMES[_script(name), kind])
        middles = (draws.pick(middle) for _ in range(1 + (attempt + 1) // 2))
        return kind + _MARK + draws.pick(first) + "".join(middles) + draws.pick(last)
    entity = reference
    # Other values with an @ are secrets, of which no part may stay.
    if re.fullmatch(r"[^@]+@[\w.-]+\.([^\W\d]+|xn--[\w-]+)", entity):
        user, _, domain = entity.rpartition("@")
        host, _, top = domain.rpartition(".")
        domain = _same_format(host, _Draws(key, host)) + "." + top
        return _same_format(user + "0" * longer, draws) + "@" + domain
    if re.fullmatch(r"(\d{1,3}\.){3}\d{1,3}", entity):
        ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
        return ".".join(str(draws.pick(ranges[3 if longer else len(part)])) for part in entity.split("."))
    if re.fullmatch(r"[0-9a-fA-F]{32,}", entity):
        digits = "0123456789abcdef" if entity == entity.lower() else "0123456789ABCDEF"
        return "".join(draws.pick(digits) for _ in range(len(entity) + longer))
    if country := re.match(r"\+\d{1,3}(?=[ .(-])|[A-Z]{2}(?=\d\d)", entity):
        return country[0] + _same_format(entity[country.end() :] + "0" * longer, draws)
    out = _same_format(entity + "0" * longer, draws)
    digits = re.sub("[ -]", "", entity)
    if digits.isdecimal() and len(digits) >= 13 and _check_sum(digits) == 0:
        plain = re.sub("[ -]", "", out)
        out = out[:-1] + str((int(plain[-1]) - _check_sum(plain)) % 10)
    return out


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity`` and ``surrogate`` for every distinct value of ``entity``."""
    entities = entities.where("entity is not null").select("entity").distinct()

    def refer(batches: Iterator[pa.RecordBatch]) -> Iterator:
        for batch, values in text_chunks(batches, "entity"):
            yield batch, [pa.array([references(v) for v in values], pa.list_(pa.string()))]

    named = storage.stage_table(with_columns(entities, {"references": ArrayType(StringType())}, refer), "entities")
    parts = named.select("entity", F.posexplode("references").alias("at", "reference"))
    given = parts.join(_assign(parts.select("reference"), key), "reference").groupBy("entity")
    resolved = given.agg(F.sort_array(F.collect_list(F.struct("at", "surrogate")))["surrogate"].alias("surrogates"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator:
        for batch, values in text_chunks(batches, "entity"):
            surrogates = batch.column("surrogates").slice(0, len(values)).to_pylist()
            yield batch, [pa.array([rewrite(v, s) for v, s in zip(values, surrogates)], pa.string())]

    return with_columns(resolved, {"surrogate": StringType()}, write).drop("surrogates")


def _assign(references: DataFrame, key: str) -> DataFrame:
    """``reference`` and ``surrogate`` for every distinct reference.

    No two references share a surrogate and no surrogate is itself a reference. Of
    those that propose the same surrogate the smallest reference keeps it.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()
    wanted = storage.stage_table(references.distinct(), "references")
    pending, settled, attempt = wanted, None, 0
    while not pending.isEmpty():

        def run(batches: Iterator[pa.RecordBatch], attempt=attempt) -> Iterator:
            for batch, values in text_chunks(batches, "reference"):
                yield batch, [pa.array([propose(v, secret, attempt) for v in values], pa.string())]

        proposed = with_columns(pending, {"surrogate": StringType()}, run)
        free = proposed.join(wanted.select(F.col("reference").alias("surrogate")), "surrogate", "left_anti")
        if settled is not None:
            free = free.join(settled.select("surrogate"), "surrogate", "left_anti")
        won = storage.stage_table(free.groupBy("surrogate").agg(F.min("reference").alias("reference")), "surrogates")
        settled = won if settled is None else settled.unionByName(won)
        pending = storage.stage_table(pending.join(won, "reference", "left_anti"), "references-left")
        attempt += 1
    return settled if settled is not None else wanted.withColumn("surrogate", F.col("reference"))


def _with_bare_names(found: DataFrame) -> DataFrame:
    """``_found`` and the pattern ``_entity`` of each text, names included that the text also gives without a title.

    Such a name joins the list as if it had the title, with a mark that says it has none.
    """
    titled = F.filter("_found", lambda e: e.rlike(rf"^(?:{_TITLE})\.? \p{{Lu}}[^0-9]*$"))
    people = F.transform(
        titled,
        lambda e: F.struct(
            F.regexp_extract(e, rf"^(?:{_TITLE})\.? ", 0).alias("title"),
            F.regexp_extract(e, rf"^(?:{_TITLE})\.? (?:(\S+) )?", 1).alias("given"),
            F.regexp_replace(F.substring_index(e, " ", -1), "['’]s$", "").alias("surname"),
        ),
    )
    named = found.withColumn("_people", people)
    either = lambda part: F.array_join(F.array_distinct(F.filter(F.col("_people")[part], lambda n: n != "")), "|")
    before = F.when(either("given") != "", F.concat(F.lit("(?:(?:"), either("given"), F.lit(") )?"))).otherwise("")
    after = F.lit(r")(?![\p{L}\p{N}]|['’-]\p{L}{2})")
    bare = F.concat(F.lit(r"|(?<![\p{L}\p{N}])"), before, F.lit("(?:"), either("surname"), after)
    pattern = F.when(F.size("_people") > 0, F.concat(F.lit(ENTITY), bare)).otherwise(F.lit(ENTITY))
    person = lambda e: F.get(F.filter("_people", lambda p: p["surname"] == F.substring_index(e, " ", -1)), F.lit(0))
    is_bare = lambda e: person(e).isNotNull() & ~F.exists("_people", lambda p: F.startswith(e, p["title"]))
    again = F.transform(
        F.regexp_extract_all("text", F.col("_entity"), F.lit(0)),
        lambda e: F.when(is_bare(e), F.concat(person(e)["title"], F.lit(_MARK), e)).otherwise(e),
    )
    return (
        named.withColumn("_entity", pattern)
        .withColumn("_found", F.when(F.size("_people") > 0, again).otherwise(F.col("_found")))
        .drop("_people")
    )


def replace_entities(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with every detected entity in ``text`` replaced, and ``n_replaced`` added.

    Whoever has the key can tell which surrogate an entity gets, so keep it
    secret. Texts without an entity, null and empty ones included, stay as they
    are. All other columns and repeated rows are kept; a column named
    n_replaced is replaced. The same entities and key give the same surrogates.
    """
    # The other columns travel in a struct, where their names cannot clash with those used here.
    columns = [c for c in documents.columns if c not in ("text", "n_replaced")]
    others = F.struct(F.lit(0).alias("text"), *columns).alias("_others")
    none = F.array().cast("array<string>")
    hinted = reduce(lambda a, b: a | b, [F.col("text").rlike(h) for h in HINTS])
    matches = F.when(hinted, F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))).otherwise(none)
    found = documents.select(others, "text", matches.alias("_found"))
    # A text's surrogates follow from the list of its entities; equal lists are resolved once.
    # The list's digest stands for it, so that no entity's row carries all the others. No entity has a line break.
    listed = F.sha2(F.array_join("_found", "\n"), 256).alias("_list")
    hits = _with_bare_names(found.where(F.size("_found") > 0))
    hits = storage.stage_table(hits.select("*", listed), "texts-with-entities")
    lists = hits.select("_list", "_found").dropDuplicates(["_list"])
    surrogates = assign_surrogates(lists.select(F.explode("_found").alias("entity")), key)
    resolved = (
        lists.select("_list", F.posexplode("_found").alias("at", "entity"))
        .join(surrogates, "entity")
        .groupBy("_list")
        .agg(F.sort_array(F.collect_list(F.struct("at", "surrogate")))["surrogate"].alias("_given"))
    )
    between = F.split("text", F.col("_entity"))
    rebuilt = F.array_join(
        F.flatten(F.transform(between, lambda part, i: F.array(part, F.coalesce(F.get("_given", i), F.lit(""))))), ""
    )
    changed = hits.join(resolved, "_list").select("_others", rebuilt.alias("text"), F.size("_found").alias("n_replaced"))
    unchanged = found.where(F.size("_found") == 0).select("_others", "text", F.lit(0).alias("n_replaced"))
    own = [F.col("text") if c == "text" else F.col("_others")[c].alias(c) for c in documents.columns if c != "n_replaced"]
    return changed.unionByName(unchanged).select(*own, "n_replaced")


def private_documents(spark: SparkSession, tables_dir: str, key: str = "example key: choose your own") -> DataFrame:
    """Every document with its personal data and secrets replaced."""
    return replace_entities(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key)
