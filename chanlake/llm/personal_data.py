"""Finds personal data by strict patterns, and disguised personal data by boosted trees.

Mail and network addresses, card and phone numbers that follow their usual
form are found by fixed patterns.  Beyond them, generous generators propose
candidates: mail addresses spelt with words, phone numbers without a country
code, account and identity numbers.  Candidates may overlap.  Boosted trees
rate each one by its format and the words before it, and a threshold per kind,
calibrated on examples that were not trained on, decides.

The trees learn from examples that this module writes by rule: personal data in
many formats, and the order numbers, dates, versions and prices that look like
it.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chanlake.llm.boosting import BoostedTrees
from chanlake.llm.spans import Span, digest, joined
from chanlake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("spelt_email", "local_phone", "account", "identity")
EXAMPLES = 6000
PRECISION = 0.98

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT_RUN = re.compile(r"[0-9]{2}|[0-9][\x20.-]")

_AT = r"(?:\(at\)|\[at\]|\{at\}| at )"
_SPELT_AT = re.compile(_AT, re.I)
_CANDIDATES = {
    "spelt_email": re.compile(rf"(?<![\w.+-])[\w.+-]{{2,40}} ?{_AT} ?" r"[\w-]{2,40}(?: ?(?:\(dot\)|\[dot\]|\{dot\}| dot |\.) ?[A-Za-z]{2,12}){1,3}", re.I),
    "local_phone": re.compile(r"(?<![\w+.,/-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-][0-9]{2,5}){1,4}(?![\w/])"),
    "account": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    "identity": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
}
_HINTS = {
    "contact": r"phone|tel\b|telefon|tél|call|mobile|fax|whatsapp|mail|write|reach|contact|kontakt",
    "money": r"iban|account|bank|konto|compte|cuenta",
    "person": r"ssn|social|security|identity|passport|born",
    "thing": r"order|invoice|version|isbn|item|model|part|ref|page|figure|total|price|code|between|scores?|lines?|meet|look|arrive",
}
# Words that stand before "at" when a place, a time or a web site follows, and usual endings of a mail address.
_PLAIN_WORDS = ("look", "looking", "meet", "met", "arrive", "arrived", "was", "were", "is", "are", "be", "us", "me", "it", "them", "here", "online",
                "available", "sold", "buy", "shop", "order", "visit", "found", "find", "see", "read", "more", "hosted", "page", "site", "work", "works")
_PLAIN_AT = re.compile(rf"(?:{'|'.join(_PLAIN_WORDS)}) ?{_AT}", re.I)
_ENDING = re.compile(r"(?:com|org|net|edu|gov|info|io|eu|[a-z]{2})", re.I)
_HINT_PATTERNS = [re.compile(p, re.I) for p in _HINTS.values()]


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    twice = "0246813579"
    return sum(int(twice[int(d)]) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    """Mail addresses from left to right; only the characters beside each ``@`` are read."""
    taken, at = 0, text.find("@")
    while at >= 0:
        start = taken + len(text[taken:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        taken = at + 1
        if domain:
            yield "email", start, domain.end()
            taken = domain.end()
        at = text.find("@", taken)


def scan(text: str) -> list[Span]:
    """Personal data in its usual form, by kind, then start."""
    found = list(_emails(text))
    if _DIGIT_RUN.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def candidates(text: str) -> list[Span]:
    """Everything that might be disguised personal data; spans of different kinds may overlap."""
    kinds = ["spelt_email"] if _SPELT_AT.search(text) else []
    if _DIGIT_RUN.search(text):
        kinds += ADDED_KINDS[1:]
    found = [(kind, *m.span()) for kind in kinds for m in _CANDIDATES[kind].finditer(text)]
    for kind, start, end in found[:]:
        # an address may end its sentence, so the part before the full stop is a candidate too
        stop = text.find(". ", start, end) if kind == "spelt_email" else -1
        if stop >= 0 and _CANDIDATES[kind].fullmatch(text, start, stop):
            found.append((kind, start, stop))
    return found


def describe(text: str, span: Span) -> list[float]:
    """The format of a candidate and what the words before it say."""
    kind, start, end = span
    part, before = text[start:end], text[max(0, start - 30):start]
    digits, groups = _digits(part), [len(g) for g in re.findall(r"[0-9]+", part)]
    iban = re.sub(r"\s", "", part)
    checks = kind == "account" and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    years = sum(1900 <= int(g) <= 2099 for g in re.findall(r"(?<![0-9])[0-9]{4}(?![0-9])", part))
    return [*(float(kind == k) for k in ADDED_KINDS), len(part), len(digits), len(groups), max(groups, default=0),
            min(groups, default=0), float(digits.startswith("0")), float(part.startswith("(")), float("." in part),
            float("-" in part), float("/" in part), float(" " in part), float(bool(re.search(r"[(\[{]at", part, re.I))),
            float(bool(re.search(r"dot", part, re.I))), float(checks), years, *(float(bool(p.search(before))) for p in _HINT_PATTERNS),
            float(". " in part), float(bool(_PLAIN_AT.match(part))), float(bool(_ENDING.fullmatch(re.split(r"[^A-Za-z]", part)[-1])))]


def _number(rng: random.Random, form: str) -> str:
    return "".join(str(rng.randint(0, 9)) if c == "#" else c for c in form)


def _account(rng: random.Random, right: bool) -> str:
    country, body = rng.choice(["DE", "FR", "ES", "GB"]), _number(rng, "#" * 18)
    check = 98 - int(body + "".join(str(int(c, 36)) for c in country) + "00") % 97
    text = f"{country}{(check if right else (check + rng.randint(1, 90)) % 97):02d}{body}"
    return " ".join(text[i:i + 4] for i in range(0, len(text), 4)) if rng.random() < 0.5 else text


def examples(rows: int = EXAMPLES, seed: int = 23) -> tuple[np.ndarray, np.ndarray]:
    """Descriptions of invented candidates, and whether each is personal data."""
    rng, x, y = random.Random(seed), [], []
    names, sites = ["anna", "j.smith", "info", "luis_r", "m-weber"], ["mail", "example", "post", "web-shop"]
    while len(y) < rows:
        real, choice = rng.random() < 0.5, rng.random()
        if choice < 0.25:
            at, dot = rng.choice([(" (at) ", " (dot) "), ("[at]", "[dot]"), (" at ", " dot "), (" at ", "."), (" (at) ", ".")])
            site = f"{rng.choice(sites)}{dot}{rng.choice(['com', 'org', 'de'])}"
            if real:
                text = f"{rng.choice(names)}{at}{site}"
            elif rng.random() < 0.3:
                text = f"{rng.choice(_PLAIN_WORDS)} at {site}"
            else:
                text = (f"{rng.choice([*_PLAIN_WORDS, *['station', 'dinner', 'children', 'people'] * 8])} at {rng.choice(['noon', 'home', 'school', 'sea'])}. "
                        f"{rng.choice(['Then', 'It', 'We', 'In', 'The', 'Everyone'])}")
        elif choice < 0.65:
            text = _number(rng, rng.choice(["0## ### ####", "(0##) ###-####", "###-###-####", "0#### ######".replace("######", "### ###"), "0#.##.##.##.##"]) if real else
                           rng.choice(["20##-0#-1#", "1#.0#.20##", "### ###", "#### ####", "##.##", "## ## ##", "##### #####", "19##-20##", "##-##"]))
        elif choice < 0.85:
            text = _account(rng, real)
        else:
            text = _number(rng, "###-##-####")
        kind_hint = "contact" if choice < 0.65 else "money" if choice < 0.85 else "person"
        hints = _HINTS[kind_hint if real or choice < 0.05 else "thing"].split("|")
        hinted = rng.random() < (1.0 if 0.85 <= choice else 0.6)
        word = re.sub(r"\\b|\?", "", rng.choice(hints)) if hinted else rng.choice(["and", "der", "la", "with"])
        line = f"some {word}: {text} more" if rng.random() < 0.5 else f"some {word} {text} more"
        if choice < 0.25 and rng.random() < 0.3:
            line = line.replace(f"{text} more", f"{text}. More")
        for span in candidates(line):
            x.append(describe(line, span))
            y.append(float(real and (span[0] != "spelt_email" or line[span[1]:span[2]] == text)))
    return np.array(x), np.array(y)


@dataclass
class Detector:
    """The trees and, per kind, the probability from which a candidate is taken."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def find(self, text: str) -> tuple[list[Span], list[Span]]:
        """Personal data in its usual form, and all personal data; added spans overlap no other."""
        base = scan(text)
        proposed = candidates(text)
        if not proposed:
            return base, base
        rated = sorted(zip(self.trees.predict(np.array([describe(text, s) for s in proposed])).tolist(), proposed), reverse=True)
        taken = np.zeros(len(text), bool)
        for _, start, end in base:
            taken[start:end] = True
        added = []
        for score, span in rated:
            if score >= self.thresholds[span[0]] and not taken[span[1]:span[2]].any():
                taken[span[1]:span[2]] = True
                added.append(span)
        return base, base + sorted(added, key=lambda s: (ADDED_KINDS.index(s[0]), s[1]))


def train_detector(precision: float = PRECISION) -> Detector:
    """A detector whose thresholds reach ``precision`` on a third of the examples that the trees never saw."""
    x, y = examples()
    held = np.arange(len(y)) % 3 == 0
    trees = BoostedTrees().fit(x[~held], y[~held])
    score, thresholds = trees.predict(x[held]), {}
    for column, kind in enumerate(ADDED_KINDS):
        own = x[held][:, column] == 1
        order = np.argsort(-score[own])
        right = np.cumsum(y[held][own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= precision)
        thresholds[kind] = max(0.5, float(score[own][order][good[-1]])) if len(good) else 2.0
    return Detector(trees, thresholds)


def personal_data_in(docs: DataFrame, detector: Detector) -> DataFrame:
    """The personal data of every row of ``docs`` (doc_id, text).

    Output: doc_id; per usual form the number of finds (n_email, n_ip, n_card,
    n_phone); base_sha256, the digest of their spans; spans, all finds; and
    n_added, how many of those the trees chose.  NULL counts as an empty text,
    and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(detector)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.find(t.as_py() or "") for t in batch.column(1)]
            counts = {f"n_{k}": pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in KINDS}
            yield pa.record_batch({
                "doc_id": batch.column(0), **counts, "base_sha256": pa.array([digest(base) for base, _ in found], pa.string()),
                "spans": pa.array([joined(every) for _, every in found], pa.string()),
                "n_added": pa.array([len(every) - len(base) for base, every in found], pa.int64())})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    return personal_data_in(read_table(spark, data_dir, "documents"), train_detector())
