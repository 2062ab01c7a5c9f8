"""Personal data replaced by surrogates of the same kind, form, script and gender.

A surrogate is derived from a secret key and the entity, so the same entity gets
the same surrogate everywhere.  All entities of a corpus are then compared:
where two would share a surrogate, or one would equal a real entity, the later
one draws again, so different entities stay different.  From the second redraw
on surrogates get longer, so that short forms do not run out of them.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable, Iterator
from ipaddress import AddressValueError, IPv6Address

from pyspark.sql import DataFrame, SparkSession, functions as F

from recordsync.llm.batches import map_rows
from recordsync.llm.tables import run_folder, spare_name, table, written

#: Ways to write phone numbers: with a country code, North American, and national ones with a leading 0.
PHONES = [r"\+\d{1,3}[ \xa0.-]?(?:\(\d{1,4}\)[ \xa0.-]?)?(?:\d{2,4}(?:[ \xa0./-]?\d{2,4}){1,4}|\d(?:[ \xa0.-]?\d{2,4}){2,4})",
          r"00[1-9]\d{0,2}[ \xa0.-](?:\(\d{1,4}\)[ \xa0.-]?)?\d{1,4}(?:[ \xa0./-]?\d{2,4}){1,4}",
          r"(?:1[ \xa0.-]?)?(?:\(\d{3}\)[ \xa0.-]?|\d{3}[.-])\d{3}[ \xa0.-]\d{4}",
          r"(?:1[ \xa0.-])?[2-9]\d\d[ \xa0][2-9]\d\d[ \xa0.-]\d{4}",
          r"0[1-9]\d{0,3}(?P<gap>[ \xa0.-])\d{2,4}(?:(?P=gap)\d{2,4}){1,4}",
          r"(?:\(0[1-9]\d{0,4}\)[ \xa0]?|0[1-9]\d{1,4}[ \xa0/-])\d{3,8}(?:[ \xa0-]\d{2,4}){0,3}",
          r"(?<!ISBN )(?<!ISBN: )(?<!ISBN-10 )(?<!ISBN-10: )0[1-9]\d{8,9}"]
#: Characters of an IBAN by country.
IBAN_SIZES = {x[:2]: int(x[2:]) for x in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 FI18 FK18 FO18 FR27 "
    "GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 "
    "MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 "
    "TN24 TR26 UA29 VA22 VG24 XK20").split()}
#: What is looked for.  Group ``v`` is the part that is replaced, where it is not the whole.
PATTERNS = {
    "email": re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}"),
    "card": re.compile(r"(?<![\w.+-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])"),
    "ip": re.compile(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"),
    "ipv6": re.compile(r"(?<![\w.])(?<![0-9A-Fa-f:]:)(?:[0-9A-Fa-f]{0,4}:){2,7}(?:\d{1,3}(?:\.\d{1,3}){3}|[0-9A-Fa-f]{1,4}|(?<=::))(?!\w|:[\w:]|\.\d)"),
    "iban": re.compile(r"(?<![\w-])[A-Z]{2}\d{2}(?:[ \xa0-]?[A-Z0-9]{4}){2,7}(?:[ \xa0-]?[A-Z0-9]{1,3})?"),
    "phone": re.compile(rf"(?<![\w.+-])(?:{'|'.join(PHONES)})(?![\w-])"),
    "national id": re.compile(r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    "access key": re.compile(r"\b(?:AKIA|ASIA)(?P<v>[0-9A-Z]{16})\b"),
    "secret": re.compile(r"(?i)\b(?:password|passwd|pwd|secret|token|api[_-]?key)\s*[=:]\s*[\"']?(?P<v>[^\s\"',;]{6,})"),
}
#: A text without a sign of this kind cannot hold the entity, which spares the search.
DIGIT = re.compile(r"\d")
SIGNS = {"email": lambda text: "@" in text, "ipv6": lambda text: "::" in text or text.count(":") > 5, "access key": lambda text: "IA" in text, "secret": lambda text: "=" in text or ":" in text}
#: Courtesy titles that introduce a name, by the gender they tell.
TITLES = {"f": ["Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Mlle", "Sra", "Señora", "Srta", "госпожа", "г-жа", "Κυρία", "κα"],
          "m": ["Mr", "Mister", "Herr", "Herrn", "Monsieur", "Sr", "Señor", "господин", "г-н", "Κύριος", "κ"]}
GENDER = {title.lower(): gender for gender, titles in TITLES.items() for title in titles}
WRITTEN_TITLES = sorted({form for titles in TITLES.values() for t in titles for form in (t, t.upper())}, key=lambda t: (-len(t), t))
NAME = re.compile(rf"(?:{'|'.join(WRITTEN_TITLES)})\b\.?[ \xa0]+(?P<names>\w[\w'’-]+(?:[ \xa0]\w[\w'’-]+){{0,2}})")
#: Syllables for invented names, and their endings by gender.
SCRIPTS = {
    "latin": ("[A-Za-zÀ-ɏ]", "ba be bo da de do fa fe ga go ka ke la le lo ma me mi na ne no pa ra re ri ro sa se ta te ti va ve vi za".split(), {"f": "a", "m": "o", "": "en"}),
    "cyrillic": ("[Ѐ-ӿ]", "ба бо ва ве го да де жа ка ко ла ле ли ма ме ми на не но па ра ре ри ро са се та те ти фе".split(), {"f": "а", "m": "ор", "": "енко"}),
    "greek": ("[Ͱ-Ͽ]", "βα γε δα δη θε κα λα λε μα με μι νι νο πα πε ρα ρι ρο σα σο τα τι φι χα".split(), {"f": "α", "m": "ος", "": "ίδης"}),
}


def canonical(kind: str, value: str) -> str:
    """What ways of writing one entity have in common: digits of numbers, letters whatever their case."""
    if kind in ("phone", "card", "national id"):
        return re.sub(r"\D", "", value)
    if kind == "iban":
        return re.sub(r"[ \xa0-]", "", value)
    if kind == "ipv6":
        return IPv6Address(value).packed.hex()
    return value.casefold() if kind == "email" or kind.startswith("name") else value


def neighbours(letter: str) -> list[str]:
    """Letters of the same script and case."""
    near = (chr((ord(letter) & ~31) + k) for k in range(32))
    return [c for c in near if c.isalpha() and c.isupper() == letter.isupper() and c.islower() == letter.islower()]


class Draws:
    """A reproducible stream of choices for one entity and attempt."""

    def __init__(self, key: bytes, kind: str, value: str, attempt: int):
        self.seed, self.block, self.n = (key, f"{kind}\0{canonical(kind, value)}\0{attempt}".encode("utf-8", "surrogatepass")), b"", 0

    def below(self, n: int) -> int:
        if len(self.block) < 4:
            self.n += 1
            self.block += hmac.new(self.seed[0], self.n.to_bytes(4, "big") + self.seed[1], hashlib.sha256).digest()
        found, self.block = int.from_bytes(self.block[:4], "big"), self.block[4:]
        return found % n

    def like(self, text: str, more: int = 0) -> str:
        """Letters for letters of the same script and case, digits for digits; other characters stay.

        ``more`` characters like the last letter or digit are added.
        """
        text += more * next((c for c in reversed(text) if c.isdecimal() or c.isalpha() and len(neighbours(c)) > 1), "a")
        out = []
        for c in text:
            if c.isdecimal():
                out.append(chr(ord(c) - int(c) + self.below(10)))
            elif "a" <= c <= "z" or "A" <= c <= "Z":
                out.append(chr((97 if c >= "a" else 65) + self.below(26)))
            elif c.isalpha():
                near = neighbours(c)
                out.append(near[self.below(len(near))])
            else:
                out.append(c)
        return "".join(out)


def luhn_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    total = sum(int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def is_card(value: str) -> bool:
    digits = re.sub(r"\D", "", value)
    return 13 <= len(digits) <= 19 and (digits[0] in "3456" or luhn_digit(digits[:-1]) == digits[-1])


def is_ipv6(value: str) -> bool:
    """Tells addresses from times, hardware addresses and qualified names such as ``a::b``."""
    try:
        return IPv6Address(value).packed != bytes(16) and (DIGIT.search(value) is not None or value.count(":") > 3)
    except AddressValueError:
        return False


def is_phone(value: str) -> bool:
    """Tells national numbers from dates and short numbers with a leading 0."""
    size = len(re.sub(r"\D", "", value))
    return 9 <= size <= 12 if re.match(r"\(?0[1-9]", value) else size >= 10 or not value.startswith("00")


def iban_length(found: str, after: str) -> int:
    """How much of the found characters is an IBAN of its country's size; 0 if none."""
    ends = [k + 1 for k, c in enumerate(found) if c.isalnum()]
    size = IBAN_SIZES.get(found[:2], len(ends) + 1)
    if size > len(ends) or (found + after)[ends[size - 1]:][:1].isalnum():
        return 0
    return ends[size - 1]


def iban_checked(value: str) -> str:
    """The account number with check digits that make it valid."""
    plain = canonical("iban", value)
    rest = int("".join(str(int(c, 36)) for c in plain[4:] + plain[:2] + "00")) % 97
    return f"{value[:2]}{98 - rest:02}{value[4:]}"


def refill(form: str, digits: str) -> str:
    """Put new digits where the form has digits."""
    new = iter(digits)
    return re.sub(r"\d", lambda _: next(new), form)


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """An invented value of the same kind and form."""
    draw, more = Draws(key, kind, value, attempt), max(0, attempt - 1)
    if kind == "email":
        name, host = value.rsplit("@", 1)
        *labels, domain, top = host.split(".")
        top = top if top.lower() in ("com", "org", "net") else "com"
        return f"{draw.like(name)}@{'.'.join([*(draw.like(x) for x in labels), draw.like(domain, more), 'example', top])}"
    if kind == "card":
        old = re.sub(r"\D", "", value)
        new = old[0] + "".join(str(draw.below(10)) for _ in old[2:])
        return refill(value, new + luhn_digit(new))
    if kind == "ip":
        ranges = {1: (1, 9), 2: (10, 90), 3: (100, 155)}
        parts = value.split(".")
        return ".".join(str(low + draw.below(n)) for low, n in (ranges[len(x)] if k >= more else (1, 254) for k, x in enumerate(parts)))
    if kind == "ipv6":
        old = canonical(kind, value)
        groups = [old[k:k + 4] for k in range(0, 32, 4)]
        first = next(k for k, x in enumerate(groups) if x != "0000")
        new = [x if k == first < 7 or x == "0000" and k < 8 - more else f"{1 + draw.below(0xffff):04x}" for k, x in enumerate(groups)]
        address = str(IPv6Address(":".join(new)))
        return address.upper() if value.isupper() else address
    if kind == "iban":
        return iban_checked(value[:4] + draw.like(value[4:]))
    if kind == "phone":
        # Country codes and the leading 0 or 1 of national numbers stay.
        code = re.match(r"\+1|(?:\+\d{1,3}|00[1-9]\d{0,2}|1)(?=[ \xa0.(-])|\(?0(?!0)|", value)[0]
        rest = value[len(code):]
        rest += more * "0"
        return code + refill(rest, "".join(str((2 + draw.below(8)) if k == 0 else draw.below(10)) for k in range(len(re.findall(r"\d", rest)))))
    if kind.startswith("name"):
        _, script, gender = kind.split(":")
        if script in SCRIPTS:
            _, syllables, endings = SCRIPTS[script]
            size = max(1, min(4, len(value) // 2 - 1)) + more
            word = "".join(syllables[draw.below(len(syllables))] for _ in range(size)) + endings[gender]
        else:
            word = draw.like(value.lower(), more)
        return word.upper() if value.isupper() and len(value) > 1 else word.capitalize() if value[:1].isupper() else word
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value):
        letters = "0123456789ABCDEF" if value.isupper() else "0123456789abcdef"
        return "".join(letters[draw.below(10)] if c.isdigit() else letters[10 + draw.below(6)] for c in value + more * value[-1])
    return draw.like(value, 0 if kind == "national id" else more)


def name_kind(word: str, gender: str) -> str:
    script = next((s for s, (letters, *_) in SCRIPTS.items() if re.match(letters, word)), "other")
    return f"name:{script}:{gender}"


def entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each entity of a whole text, in order and without overlap.

    A name is found by the courtesy title before it: given names take the
    title's gender, the last name none.  The same words are then replaced
    wherever else they stand in the text.
    """
    found, any_digit = [], DIGIT.search(text) is not None
    for kind, pattern in PATTERNS.items():
        if SIGNS[kind](text) if kind in SIGNS else any_digit:
            for m in pattern.finditer(text):
                span = m.span("v") if "v" in pattern.groupindex else m.span()
                if kind == "card" and not is_card(m[0]) or kind == "ip" and any(int(x) > 255 for x in m[0].split(".")):
                    continue
                if kind == "phone" and not is_phone(m[0]) or kind == "ipv6" and not is_ipv6(m[0]):
                    continue
                if kind == "iban":
                    if not (size := iban_length(m[0], text[m.end():m.end() + 1])):
                        continue
                    span = m.start(), m.start() + size
                found.append((*span, kind))
    names: dict[str, str] = {}
    for m in NAME.finditer(text):
        if m.start() and (text[m.start() - 1].isalnum() or text[m.start() - 1] == "_"):
            continue
        gender, words = GENDER[re.split(r"[. \xa0]", m[0])[0].lower()], []
        for word in re.split("[ \xa0]", m["names"]):
            if not (word[0].isupper() or word[0].isalpha() and word[0].lower() == word[0].upper()):
                break
            words.append(word)
        for k, word in enumerate(words):
            names.setdefault(word, name_kind(word, gender if k < len(words) - 1 else ""))
    if names:
        anywhere = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})(?!\w)")
        found += [(*m.span(), names[m[0]]) for m in anywhere.finditer(text)]
    kept, end = [], 0
    for start, stop, kind in sorted(found, key=lambda e: (e[0], -e[1])):
        if start >= end:
            kept.append((start, stop, kind))
            end = stop
    return kept


def replace_entities(text: str, stand_in: Callable[[str, str], str]) -> tuple[str, int]:
    """The text with each entity replaced, and the number of entities."""
    parts, at, found = [], 0, entities(text)
    for start, stop, kind in found:
        parts += [text[at:start], stand_in(kind, text[start:stop])]
        at = stop
    return "".join([*parts, text[at:]]) if found else text, len(found)


MENTIONS = "doc_id long, kind string, identity string, value string"
DRAWN = "kind string, identity string, value string, attempt int, stand_in string"


def redrawn_entities(docs: DataFrame, key: bytes, folder: str) -> DataFrame | None:
    """Settle collisions over all entities of the corpus.

    Returns ``doc_id, kind, identity, attempt`` of the entities that had to
    draw more than once, or None where none had to.
    """

    def mentions(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            for kind, value in {(kind, text[a:b]) for a, b, kind in entities(text or "")}:
                yield doc_id, kind, canonical(kind, value), value

    def draw(rows: Iterator[tuple]) -> Iterator[tuple]:
        for kind, identity, value, attempt in rows:
            yield kind, identity, value, attempt, canonical(kind, surrogate(key, kind, value, attempt))

    found = written(map_rows(docs, mentions, MENTIONS), f"{folder}/mentions")
    known = found.groupBy("kind", "identity").agg(F.min("value").alias("value"), F.lit(0).alias("attempt"))
    drawn = written(map_rows(known, draw, DRAWN), f"{folder}/drawn-0")
    real = found.select(F.col("identity").alias("stand_in")).distinct()
    for k in range(1, 40):
        # Of the entities that share a stand-in the smallest keeps it, but none may keep a real entity's.
        shared = drawn.groupBy("stand_in").agg(F.min(F.struct("identity", "kind")).alias("owner"), F.count("*").alias("n")).where("n > 1")
        clashes = (shared.select("stand_in", "owner", F.lit(False).alias("is_real"))
                   .unionByName(drawn.join(real, "stand_in", "left_semi").select("stand_in", F.lit(True).alias("is_real")), True)
                   .groupBy("stand_in").agg(F.max("owner").alias("owner"), F.max("is_real").alias("is_real")))
        clashes = written(clashes, f"{folder}/clashes-{k}")
        if clashes.isEmpty():
            break
        loses = F.col("is_real") | (F.col("owner") != F.struct("identity", "kind"))
        again = drawn.join(clashes, "stand_in", "left").select(
            "kind", "identity", "value", (F.col("attempt") + F.when(loses, 1).otherwise(0)).alias("attempt"))
        drawn = written(map_rows(again, draw, DRAWN), f"{folder}/drawn-{k}")
    else:
        raise RuntimeError("surrogates still collide: the entities' forms leave too few values")
    if k == 1:
        return None
    return found.select("doc_id", "kind", "identity").join(drawn.where("attempt > 0").select("kind", "identity", "attempt"), ["kind", "identity"])


def replace_personal_data(docs: DataFrame, key: bytes, folder: str) -> DataFrame:
    """The table with surrogates in ``text``, all columns kept, and the count of replaced entities.

    The count is the last column.  Null texts stay null with a count of 0, and
    empty texts stay empty.  Repeated rows get equal texts.  An empty table
    gives an empty one.
    """
    n_name, redraws = spare_name(docs, "n_entities"), spare_name(docs, "redraws")
    settled = redrawn_entities(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), key, folder)
    if settled is not None:
        per_doc = (settled.groupBy("doc_id").agg(F.collect_set(F.struct("kind", "identity", "attempt")).alias(redraws))
                   .withColumnRenamed("doc_id", spare_name(docs, "redraw_id")))
        per_doc = written(per_doc, f"{folder}/redraws")
        docs = docs.join(per_doc, docs["doc_id"].eqNullSafe(per_doc[per_doc.columns[0]]), "left").drop(per_doc.columns[0])
    else:
        docs = docs.withColumn(redraws, F.lit(None).cast("array<struct<kind:string,identity:string,attempt:int>>"))

    @F.udf("struct<text:string,n:long>", useArrow=True)
    def rewrite(text, redrawn):
        attempts = {(r["kind"], r["identity"]): r["attempt"] for r in redrawn or ()}

        def stand_in(kind: str, value: str) -> str:
            return surrogate(key, kind, value, attempts.get((kind, canonical(kind, value)), 0))

        return replace_entities(text, stand_in) if text else (text, 0)

    result = spare_name(docs, "rewritten")
    docs = docs.withColumn(result, rewrite(F.col("text").cast("string"), F.col(redraws)))
    return docs.withColumns({"text": F.col(f"{result}.text"), n_name: F.col(f"{result}.n")}).drop(result, redraws)


#: Stands in for the secret key that a real run passes.
DEFAULT_KEY = b"replace this key"


def personal_data(spark: SparkSession, tables_dir: str, key: bytes = DEFAULT_KEY) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return replace_personal_data(table(spark, tables_dir, "documents"), key, run_folder(spark, "personal_data"))
