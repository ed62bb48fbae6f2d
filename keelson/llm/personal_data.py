"""Find personal data by anchors that local parsers expand.

One Aho-Corasick pass over a text finds the anchors: at-signs, plus signs, digits,
``://`` and words that announce an identifier. A parser per kind then walks
outwards from its anchor to the boundaries and validates what it found, so text
without anchors costs nothing more.
"""

from __future__ import annotations

import re
import string

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.batches import slices

# Kinds whose spans are fixed by a pattern and a check; the others are added by cues.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")

# Words that announce an account or identity number, in the corpus languages.
ACCOUNT_CUES = ("iban", "account no", "account number", "ssn", "social security", "passport", "konto", "kontonummer",
                "ausweis", "compte", "passeport", "cuenta", "pasaporte", "tax id")

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
DIGITS = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*\Z")
USER_INFO = re.compile(r"[^\s/?#@\"'<>]+@(?:[A-Za-z0-9.-]+|\[[0-9A-Fa-f:.]+\])(?::[0-9]+)?")
# Between a cue and its number: separators, and a word for "number" in the corpus languages.
BEFORE_NUMBER = re.compile(r"[\s:#=.-]{0,4}(?:(?i:numbers?|nummer|num[eé]ro|número|num|no|nr|n[°º])(?![^\W\d_])[\s:#=.-]{0,4})?")
# Groups after a blank or hyphen belong to the number if they hold a digit or are a check letter, as in 12345678-Z.
NUMBER = re.compile(r"[A-Za-z]{0,2}[0-9](?:(?:[ -](?=[A-Za-z]*[0-9])|-(?=[A-Za-z](?![A-Za-z0-9])))?[A-Za-z0-9]){4,33}"
                    r"(?![A-Za-z0-9])")
# Characters of an international bank account number by country; its groups may be letters only.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBANS = {country: re.compile(rf"[A-Za-z]{{2}}[0-9]{{2}}(?:[ -]?[A-Za-z0-9]){{{length - 4}}}(?![A-Za-z0-9])")
         for length, countries in IBAN_LENGTHS.items() for country in countries.split()}


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def compact(number: str) -> str:
    """A number without blanks and hyphens, in capitals."""
    return re.sub("[ -]", "", number).upper()


def passes_iban(number: str) -> bool:
    """The check sum of international bank account numbers."""
    turned = number[4:] + number[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


class SpanFinder:
    """Finds (start, end, kind) spans in a text; positions count characters, end exclusive."""

    def __init__(self, cues: tuple[str, ...] = ACCOUNT_CUES):
        self.anchors = ahocorasick.Automaton()
        for anchor, kind in (("@", "email"), ("+", "phone"), ("://", "login"), *((d, "digit") for d in string.digits)):
            self.anchors.add_word(anchor, kind)
        for cue in cues:
            self.anchors.add_word(cue.lower(), "account")
        self.anchors.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, str]]:
        spans, past = [], dict.fromkeys((*KINDS, "run"), 0)

        def add(kind: str, start: int, end: int, valid: bool) -> None:
            past[kind] = end  # a match that fails its check is used up as well
            if valid:
                spans.append((start, end, kind))

        # Cues count in any case. Only this letter grows in lower case, which would shift the positions.
        for at, anchor in self.anchors.iter(text.replace("İ", "I").lower()):
            if anchor == "digit":
                if at >= past["card"]:
                    found = CARD.match(text, at)
                    if found:
                        digits = found.group().replace(" ", "").replace("-", "")
                        add("card", at, found.end(), 14 <= len(digits) <= 19 and passes_luhn(digits))
                if at >= past["ip"] and at >= past["run"]:
                    found = IP.match(text, at)
                    if found:
                        add("ip", at, found.end(), all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in found.groups())))
                    else:  # no later start in this run of digits can match either
                        past["run"] = DIGITS.match(text, at).end()
            elif anchor == "email":
                start = past["email"] + len(text[past["email"]:at].rstrip(LOCAL_PART)) if at - past["email"] < 256 \
                    else self._local_start(text, past["email"], at)
                found = start < at and DOMAIN.match(text, at + 1)
                if found:
                    add("email", start, found.end(), True)
            elif anchor == "phone":
                found = at >= past["phone"] and PHONE.match(text, at)
                if found:
                    add("phone", at, found.end(), 10 <= sum(map(str.isdigit, found.group())) <= 15)
            elif anchor == "login":
                scheme = SCHEME.search(text, max(past["login"], at - 22), at - 2)
                found = scheme and USER_INFO.match(text, at + 1)
                if found:
                    add("login", scheme.start(), found.end(), True)
            elif at >= past["account"]:
                start = BEFORE_NUMBER.match(text, at + 1).end()
                iban = IBANS.get(text[start:start + 2].upper())
                found = iban and iban.match(text, start)
                if not found or not passes_iban(compact(found[0])):
                    found = NUMBER.match(text, start)
                if found:
                    number = compact(found[0])
                    coded = number[:2].isalpha()
                    add("account", *found.span(), passes_iban(number) if coded and len(number) > 14
                        else sum(map(str.isdigit, number)) >= 6)
        return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))

    @staticmethod
    def _local_start(text: str, low: int, at: int) -> int:
        """Start of the run of local-part characters before ``at``, looking back in growing steps."""
        step = 128
        while at - step > low and not text[at - step:at].rstrip(LOCAL_PART):
            step *= 2
        low = max(low, at - step)
        return low + len(text[low:at].rstrip(LOCAL_PART))


def mask(text: str, spans: list[tuple[int, int, str]]) -> str:
    """Replace each span by its kind in angle brackets; overlapping spans become one."""
    parts, past = [], 0
    for start, end, kind in spans:
        if start >= past:
            parts += text[past:start], f"<{kind.upper()}>"
        past = max(past, end)
    return "".join(parts) + text[past:]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       carry: str | None = None) -> DataFrame:
    """Spans and masked text of every whole text: the id, ``spans`` (array of start, end, kind) and ``masked``.

    A null text counts as empty and has no spans. One row comes back per input row,
    repeated rows included. Other columns are not carried, but for the one named
    ``carry``, which comes back as ``row``. Rows are independent, so hot sources and
    copies don't matter.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       (F.col(carry) if carry else F.lit(None).cast("int")).alias("row"))
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def run(batches):
        finder = SpanFinder()
        for part in slices(batches, "text"):
            texts = part.column("text").to_pylist()
            found = [finder.find(text) for text in texts]
            spans = pa.array([[dict(zip(("start", "end", "kind"), s)) for s in row] for row in found], span_type)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("row"), spans, pa.array(map(mask, texts, found), pa.string())],
                names=["id", "row", "spans", "masked"])

    found = rows.mapInArrow(run, rows.select(
        "id", "row", F.lit(None).cast("array<struct<start:int,end:int,kind:string>>").alias("spans"),
        F.col("text").alias("masked")).schema)
    return (found if carry else found.drop("row")).withColumnRenamed("id", id_col)


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data per document: a count per base kind, a digest of the base spans, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{base}/documents.parquet"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
