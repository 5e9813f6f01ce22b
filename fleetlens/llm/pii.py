"""Finding and masking personal data in texts.

Regular expressions propose spans. Validators such as the Luhn checksum of card
numbers and the mod-97 checksum of IBANs confirm or drop them. What remains has a
score: how telling its form is by itself, more if a fitting word stands nearby and
less if a word speaks against it. Spans that score ``MIN_SCORE`` or more are kept.
Forms that need such a word to be kept are social security numbers and secrets, unless
a secret has a form that nothing else has, such as a private key block.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.llm.text import per_text

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
MIN_SCORE = 0.5
#: Characters before and after a span in which words count as nearby.
NEARBY = 40
RAISE, LOWER = 0.3, 0.2

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ so that long runs of letters cost one pass."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    find = re.compile(pattern).finditer
    return lambda text: (m.span() for m in find(text))


def _digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn checksum of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN without blanks has valid check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _is_address(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.split("."))


#: Characters of an IBAN in the countries that have settled its form.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_IBAN_HEAD = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
_IBAN_REST = re.compile(r"(?: ?[A-Z0-9]){11,30}")
_WORD_END = re.compile(r"(?<=[A-Z0-9])(?![A-Za-z0-9])")


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Valid IBANs, which end where their country's do, whatever word follows.

    Those of other countries end at the last blank that leaves valid check digits.
    """
    done = 0
    for head in _IBAN_HEAD.finditer(text):
        start = head.start()
        rest = _IBAN_REST.match(text, head.end()) if start >= done else None
        if not rest:
            continue
        length = IBAN_LENGTHS.get(head[0][:2])
        for end in range(rest.end(), head.end() + 10, -1):
            account = text[start:end].replace(" ", "")
            if _WORD_END.match(text, end) and len(account) >= 15 and length in (None, len(account)) and mod97(account):
                done = end
                yield start, end
                break


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how to propose, confirm and score it."""

    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    words: str
    against: str = r"(?!)"
    #: Forms of this kind that tell by themselves.
    telling: str = r"(?!)"


#: A private key block, a JSON web token with all its parts (they start as base64 of ``{"`` does), or any long run.
_SECRET = (
    r"-----BEGIN (?:(?!PRIVATE)[A-Z0-9]+ )*+PRIVATE KEY(?: BLOCK)?-----[^-]*+(?:-(?!----)[^-]*+)*+-----END (?:(?!PRIVATE)[A-Z0-9]+ )*+PRIVATE KEY(?: BLOCK)?-----"
    r"|(?<![A-Za-z0-9+/_-])(?:eyJ[A-Za-z0-9_-]++(?:\.\.?[A-Za-z0-9_-]++){2,3}+|[A-Za-z0-9+/_-]{20,}+)(?![A-Za-z0-9+/_-])"
)
#: How the keys of widely used services begin, and how long they are.
_SERVICE_KEYS = (
    r"-----BEGIN|(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsur]_[A-Za-z0-9]{36}|github_pat_[A-Za-z0-9_]{22,}|glpat-[A-Za-z0-9_-]{20,}"
    r"|xox[abeoprs]-[0-9]+-[A-Za-z0-9-]{10,}|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35}|npm_[A-Za-z0-9]{36}"
    r"|eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+)(?![A-Za-z0-9])"
)

#: In the order in which spans with one start are listed.
KINDS = (
    Kind("email", _emails, lambda found: True, 0.9, "mail|contact|write to"),
    Kind("ip", _matches(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"), _is_address, 0.7, r"\bip\b|address|host|server", "version|release"),
    Kind("card", _matches(r"[0-9](?:[ -]?[0-9])++"), lambda found: 12 <= len(d := _digits(found)) <= 19 and luhn(d), 0.7, "card|visa|credit|debit|pay", "isbn|order|serial"),
    Kind("phone", _matches(r"\+[0-9][ ().0-9-]+[0-9]"), lambda found: 9 <= len(_digits(found)) <= 15, 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", _ibans, lambda found: True, 0.8, "iban|account|bank"),
    Kind("ssn", _matches(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"), lambda found: True, 0.3, r"\bssn\b|social security"),
    Kind("secret", _matches(_SECRET), lambda found: re.search("[0-9]|-----BEGIN", found) is not None, 0.2, "token|secret|passw|api.?key|credential", telling=_SERVICE_KEYS),
)


def _find(text: str) -> list[tuple[str, int, int, float]]:
    found = []
    for order, kind in enumerate(KINDS):
        for start, end in kind.propose(text):
            if not kind.confirm(text[start:end]):
                continue
            nearby = f"{text[max(0, start - NEARBY) : start]}\n{text[end : end + NEARBY]}".lower()
            score = 0.9 if re.search(kind.telling, text[start:end]) else kind.score
            score += RAISE if re.search(kind.words, nearby) else 0
            score -= LOWER if re.search(kind.against, nearby) else 0
            if score >= MIN_SCORE - 1e-9:
                found.append((start, order, end, min(score, 1.0)))
    return [(KINDS[order].name, start, end, score) for start, order, end, score in sorted(found)]


def find_personal_data(text: str | Column) -> Column:
    """The personal data in each text, as an array of (kind, start, end, score).

    Positions count code points, the end is exclusive. Spans are ordered by start
    and then as ``KINDS`` are; spans of different kinds may overlap. Null and empty
    texts have none.
    """
    return per_text(lambda: lambda document: _find(document.decode("utf-8", "replace")), SPANS)(
        F.col(text) if isinstance(text, str) else text
    )


def mask(text: str | Column, spans: Column) -> Column:
    """Each text with its spans replaced by their kind, such as ``<EMAIL>``.

    Overlapping spans are replaced together, under the name of the first.
    """

    def start():
        def masked(document: bytes, found: list[dict] | None):
            plain = document.decode("utf-8", "replace")
            kept, at = [], 0
            for span in found or ():
                if span["start"] >= at:
                    kept += [plain[at : span["start"]], f"<{span['kind'].upper()}>"]
                at = max(at, span["end"])
            return "".join([*kept, plain[at:]])

        return masked

    return per_text(start, "string")(F.col(text) if isinstance(text, str) else text, spans)
