"""Personal data in texts: exact patterns, and further spans found by weak supervision.

Emails, IP addresses, card and phone numbers follow fixed patterns. Other strings may be credentials,
account numbers or street addresses. Three labelers propose such strings and vote on all of them: by the string's
own form, by telling words before it or a street's name in it, and by the characters around it. No one knows the truth, so expectation-maximisation estimates from all
votes how reliable each labeler is; a classifier then learns the resulting probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilekit.llm.storage import stored

#: The exact kinds, then those that the classifier decides on.
KINDS = ("email", "ip", "card", "phone", "secret", "number", "address")
TELLING = ("account", "card", "iban", "key", "passport", "password", "passwd", "secret", "ssn", "token")

#: Words that end, or in some languages begin, the name of a street.
STREETS = ("Street", "St", "Road", "Rd", "Avenue", "Ave", "Lane", "Drive", "Boulevard", "Blvd", "Square", "Court", "Terrace", "Crescent", "Close", "Way")
STREETS_FIRST = ("rue", "avenue", "boulevard", "place", "calle", "avenida", "plaza", "paseo")
STREETS_JOINED = ("straße", "strasse", "str.", "gasse", "allee", "platz")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
OTHER = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z_-]*+[0-9][A-Za-z0-9_-]{8,}")
KEY = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Z]*+[0-9])[A-Z0-9]{16,}+(?![A-Za-z0-9_-])")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
FORM = re.compile(r"[0-9a-f]{24,}|[0-9A-F]{24,}|[0-9]{9,19}")
WORD = re.compile(rf"(?<![A-Za-z])(?:{'|'.join(TELLING)})", re.IGNORECASE)
NAME = r"[^\W\d_][\w'-]{0,30}"
ADDRESS = re.compile(
    rf"(?<!\w)(?:[0-9]{{1,5}}[A-Za-z]? (?:(?=[^\W\d_a-z]){NAME} ){{1,3}}(?:{'|'.join(STREETS)})(?!\w)"
    rf"|[0-9]{{1,5}},? (?:{'|'.join(STREETS_FIRST)}) {NAME}(?: {NAME})?"
    rf"|(?=[^\W\d_a-z])[^\W\d_]{{1,30}}?(?:{'|'.join(map(re.escape, STREETS_JOINED))}) [0-9]{{1,5}}[a-z]?(?!\w))"
)
#: What may stand between a telling word and its value, with the sign that announces one.
LINK = re.compile(r"(?:s|[ _-]?(?:no|nr|number|id|code))?(?![A-Za-z0-9])\.?[\"']?[ \t]{0,4}([:=]|is\b|)[ \t]{0,4}", re.IGNORECASE)
VALUE = re.compile(r"\"([^\"\n]{4,4096})\"|'([^'\n]{4,4096})'|([^\s\"'<>]{4,4096}+)(?![^\s\"'<>])")
QUOTED = re.compile(r"[=:][ \t]{0,4}([\"'])([^\s\"']{6,4096})\1")

SPAN = "struct<kind:int,start:int,end:int>"
TRAITS = ["form", "telling", "around", "length", "digits"]
CANDIDATE = "struct<kind:int,start:int,end:int," + ",".join(f"{t}:int" for t in TRAITS) + ">"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ back over the characters a local part may have; a regex would try every start."""
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        at += 1
        if start < at - 1 and (found := DOMAIN.match(text, at)):
            done = at = found.end()
            yield start, done


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end (exclusive, in characters) of what follows the exact patterns."""
    out = [(0, *x) for x in _emails(text)]
    out += [(1, *m.span()) for m in IP.finditer(text) if all(len(p := g.lstrip("0")) < 4 and int(p or 0) < 256 for g in m.groups())]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            out.append((2, *m.span()))
    return out + [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]


def _is_iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers whose check digits are right; a word after one may look like its last group."""
    for m in IBAN.finditer(text):
        end = m.end()
        while end - m.start() >= 12 and not _is_iban(text[m.start() : end]):
            end = text.rfind(" ", m.start(), end)
        if end - m.start() >= 12:
            yield m.start(), end


def _told(text: str) -> Iterator[tuple[int, int]]:
    """Values after telling words. Only an announced password or secret may lack digits."""
    at = 0
    while word := WORD.search(text, at):
        at = word.end()
        if (link := LINK.match(text, at)) and (value := VALUE.match(text, link.end())):
            start, end = value.span(value.lastindex)
            if value.lastindex == 3:
                end = start + len(value[3].rstrip(".,;:!?)"))
            free = word[0].lower() in ("password", "passwd", "secret") and (link[1] in (":", "=") or link[1] and value.lastindex < 3)
            if end - start >= 4 and "://" not in text[start:end] and (free or any(c.isdigit() for c in text[start:end])):
                at = end
                yield start, end


def candidates(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, ...]]:
    """Other strings that a labeler proposes: kind, start, end, three votes (1 yes, 0 none, -1 no), and their make-up."""
    taken = bytearray(len(text))
    for _, start, end in known:
        taken[start:end] = b"\1" * (end - start)
    quoted = (m.span(2) for m in QUOTED.finditer(text) if any(c.isdigit() for c in m[2]))
    proposed = [(1, (m.span() for m in ADDRESS.finditer(text))), (1, _ibans(text)), (1, (m.span() for m in KEY.finditer(text))), (0, _told(text)), (0, quoted), (-1, (m.span() for m in OTHER.finditer(text)))]
    for place, vote, (start, end) in ((k, vote, span) for k, (vote, spans) in enumerate(proposed) for span in spans):
        street = place == 0
        if 1 in taken[start:end]:
            continue
        taken[start:end] = b"\1" * (end - start)
        own = text[start:end]
        digits = sum(c.isdigit() for c in own)
        told = WORD.search(text, max(0, start - 24), start)
        form = 1 if vote > 0 or FORM.fullmatch(own) else vote if digits < 3 else 0
        around = text[max(0, start - 24) : start].rstrip(" ")[-1:]
        yield (
            6 if street else 4 if digits < len(own) else 5, start, end, form, int(bool(told) or street),
            1 if around and around in "=:\"'" else -1 if around and around in "/?&" else 0, min((end - start) // 8, 7), 10 * digits // len(own),
        )


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span, candidate = (pa.list_(pa.struct([(f.split(":")[0], pa.int32()) for f in kind[7:-1].split(",")])) for kind in (SPAN, CANDIDATE))
    names = ["kind", "start", "end"]
    for batch in batches:
        exact, others = [], []
        for text in batch.column("text").to_pylist():
            exact.append(known := exact_spans(text or ""))
            others.append([dict(zip([*names, *TRAITS], c, strict=True)) for c in candidates(text or "", known)])
        exact = [[dict(zip(names, s, strict=True)) for s in x] for x in exact]
        yield pa.record_batch([batch.column("id"), pa.array(exact, span), pa.array(others, candidate)], ["id", "exact", "others"])


def estimate_truth(votes: np.ndarray, count: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each vote pattern (a row; -1, 0, 1 for each labeler) marks personal data."""
    truth = np.clip(0.5 + 0.2 * votes.sum(1), 0.05, 0.95)
    for _ in range(rounds):
        log = np.zeros((len(votes), 2))
        for side, weight in enumerate((count * (1 - truth), count * truth)):
            log[:, side] = np.log(weight.sum() + 1)
            for labeler in votes.T:
                each = np.array([weight[labeler == v].sum() + 1 for v in (-1, 0, 1)])
                log[:, side] += np.log(each / each.sum())[labeler + 1]
        truth = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -30, 30)))
    return truth


def _design(traits: np.ndarray) -> np.ndarray:
    return np.hstack([traits / np.array([1, 1, 1, 7, 10]), np.ones((len(traits), 1))])


def fit_spans(traits: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Weights of a logistic model of the estimated truth, by Newton's method."""
    x, truth, w = _design(traits), estimate_truth(traits[:, :3], count), np.zeros(6)
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (count * p * (1 - p))[:, None]).T @ x + np.eye(6), x.T @ (count * (truth - p)) - w)
    return w


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` for every row: an array of kind (its place in ``KINDS``), start and end.

    Places count characters; the end is exclusive; spans are sorted by kind, then start. Exact spans are
    never dropped, and others never overlap them. A null text is empty. The labelers' reliability and the
    classifier come from counts over all rows; without any candidate there are only exact spans.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = stored(own.mapInArrow(_scan, f"id {docs.schema[id_col].dataType.simpleString()}, exact array<{SPAN}>, others array<{CANDIDATE}>"), "spans")
    # At most 3 x 2 x 3 x 8 x 11 rows.
    seen = found.select(F.explode("others").alias("x")).groupBy(*(F.col(f"x.{t}") for t in TRAITS)).count().collect()
    if not seen:
        return found.select(F.col("id").alias(id_col), F.array_sort("exact").alias("spans"))
    table = np.array([list(r) for r in seen])
    weights = fit_spans(table[:, :5], table[:, 5].astype(float)).tolist()
    scale = [1, 1, 1, 7, 10]

    def personal(x):
        return sum((F.lit(w / s) * x[t] for w, s, t in zip(weights, scale, TRAITS, strict=False)), F.lit(weights[5])) > 0

    span = lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))
    others = F.transform(F.filter("others", personal), span)
    return found.select(F.col("id").alias(id_col), F.array_sort(F.concat("exact", others)).alias("spans"))
