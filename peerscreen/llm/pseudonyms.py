"""Replace personal data by pseudonyms of the same format.

Each value found is permuted within the set of values of its format by a keyed
Feistel network, so equal values get equal pseudonyms in every document, and
different values never share one.  Values are validated first: card numbers by
their check digit, dates by the calendar, addresses by their range.  Where a
permuted value would not be valid, the permutation is applied again until one
is (cycle walking), which keeps it one-to-one.  Whoever holds the key can
reverse it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from peerscreen.llm.text import text_bytes

ROUNDS = 8


class Feistel:
    """A keyed permutation of 0 .. size-1, separate for every purpose."""

    def __init__(self, key: bytes, purpose: str, size: int):
        self.key, self.purpose, self.size = key, purpose.encode(), size
        self.left = max(2, int(size**0.5))
        while self.left * self.left < size:
            self.left += 1

    def _round(self, number: int, value: int) -> int:
        data = b"%s|%d|%d|%d" % (self.purpose, self.size, number, value)
        return int.from_bytes(hmac.digest(self.key, data, hashlib.sha256)[:16], "big")

    def _once(self, value: int) -> int:
        a, b = divmod(value, self.left)
        for number in range(ROUNDS):
            a, b = b, (a + self._round(number, b)) % self.left
        return a * self.left + b

    def _back(self, value: int) -> int:
        a, b = divmod(value, self.left)
        for number in reversed(range(ROUNDS)):
            a, b = (b - self._round(number, a)) % self.left, a
        return a * self.left + b

    def permute(self, value: int) -> int:
        value = self._once(value)
        while value >= self.size:
            value = self._once(value)
        return value

    def restore(self, value: int) -> int:
        value = self._back(value)
        while value >= self.size:
            value = self._back(value)
        return value


def check_digit(digits: str) -> str:
    """The digit that completes a number under the Luhn rule."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (2 if place % 2 == 0 else 1)
        total += value - 9 if value > 9 else value
    return str(-total % 10)


FIRST_DAY = dt.date(1900, 1, 1)
DAYS = (dt.date(2100, 1, 1) - FIRST_DAY).days

_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"


class Pseudonyms:
    """Finds personal data in a text and permutes it; ``reverse`` undoes that."""

    # Whatever can be personal data, in the order in which alternatives are tried.
    PATTERN = re.compile(
        r"(?P<email>(?<![\w.+-])[A-Za-z0-9_.+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}(?![\w-]))"
        r"|(?P<secret>(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])|(?<![0-9a-zA-Z])(?=[0-9a-f]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{16,128}(?![0-9a-zA-Z])"
        r"|(?<![0-9a-zA-Z])(?=[0-9A-F]*[A-F])(?=[A-F]*[0-9])[0-9A-F]{16,128}(?![0-9a-zA-Z]))"
        r"|(?P<date>(?<!\d)(?<!\d[-/.])(?:\d{4}-\d{2}-\d{2}|\d{2}[/.]\d{2}[/.]\d{4})(?!\d)(?![-/.]\d))"
        r"|(?P<address>(?<!\d)(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\d)(?!\.\d))"
        r"|(?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|(?<![\w(])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-]))"
        r"|(?P<identity>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))"
        r"|(?P<card>(?<![\d-])\d(?:[ -]?\d){12,18}(?!\d))"
    )

    def __init__(self, key: bytes, reverse: bool = False):
        self.key, self.reverse = key, reverse

    def _permuted(self, purpose: str, value: int, size: int, valid: Callable[[int], bool] = lambda _: True) -> int:
        network = Feistel(self.key, purpose, size)
        step = network.restore if self.reverse else network.permute
        value = step(value)
        while not valid(value):
            value = step(value)
        return value

    def _digits(self, purpose: str, text: str, valid: Callable[[str], bool] = lambda _: True) -> str:
        """Permute a text's digits and leave everything between them."""
        digits = "".join(c for c in text if c in _DIGITS)
        width = len(digits)
        new = iter(str(self._permuted(f"{purpose}{width}", int(digits), 10**width, lambda v: valid(str(v).zfill(width)))).zfill(width))
        return "".join(next(new) if c in _DIGITS else c for c in text)

    def _letters(self, purpose: str, text: str, alphabets: tuple[str, ...]) -> str:
        """Permute a text within the texts that have the same kind of character at every place."""
        kinds = [next((a for a in alphabets if c in a), c) for c in text]
        value, size = 0, 1
        for c, kind in zip(text, kinds, strict=True):
            value, size = value * len(kind) + kind.index(c), size * len(kind)
        shape = "".join(k if len(k) == 1 else str(alphabets.index(k)) for k in kinds)
        value = self._permuted(f"{purpose}{shape}", value, size)
        out = []
        for kind in reversed(kinds):
            value, place = divmod(value, len(kind))
            out.append(kind[place])
        return "".join(reversed(out))

    def email(self, text: str) -> str:
        name, _, host = text.partition("@")
        return f"{self._letters('email', name, (_LOWER, _UPPER, _DIGITS))}@{host}"

    def secret(self, text: str) -> str:
        if text.startswith("AKIA"):
            return "AKIA" + self._letters("key", text[4:], (_UPPER + _DIGITS,))
        upper = text.isupper()

        def valid(value: int) -> bool:
            digits = f"{value:0{len(text)}x}"
            return not digits.isdecimal() and not digits.isalpha()

        value = self._permuted(f"{'HEX' if upper else 'hex'}{'0' * len(text)}", int(text, 16), 16 ** len(text), valid)
        return f"{value:0{len(text)}{'X' if upper else 'x'}}"

    def date(self, text: str) -> str | None:
        if text[4] == "-":
            return self._day(text, "%Y-%m-%d", 1)
        gap = text[2]
        # Month first is read only where day first can't be, and stays so.
        return self._day(text, f"%d{gap}%m{gap}%Y", 1) or self._day(text, f"%m{gap}%d{gap}%Y", 13)

    def _day(self, text: str, form: str, least: int) -> str | None:
        try:
            day = (dt.datetime.strptime(text, form).date() - FIRST_DAY).days
        except ValueError:
            return None
        if not 0 <= day < DAYS:
            return None
        day = self._permuted(f"date{least}", day, DAYS, lambda d: (FIRST_DAY + dt.timedelta(d)).day >= least)
        return (FIRST_DAY + dt.timedelta(day)).strftime(form)

    def address(self, text: str) -> str | None:
        parts = text.split(".")
        if any(int(p) > 255 or p != str(int(p)) for p in parts):
            return None
        value = self._permuted("address", int.from_bytes(bytes(map(int, parts)), "big"), 2**32)
        return ".".join(map(str, value.to_bytes(4, "big")))

    def phone(self, text: str) -> str | None:
        country = re.match(r"\+\d{1,3}(?=\D)|\+\d|", text).group()
        rest = text[len(country) :]
        if not 7 <= sum(c in _DIGITS for c in rest) <= 14:
            return None
        return country + self._digits("phone", rest)

    def identity(self, text: str) -> str | None:
        def valid(digits: str) -> bool:
            return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"

        return self._digits("identity", text, valid) if valid(text.replace("-", "")) else None

    def card(self, text: str) -> str | None:
        digits = "".join(c for c in text if c in _DIGITS)
        if check_digit(digits[:-1]) != digits[-1] or not digits.strip("0"):
            return None
        width = len(digits) - 2

        def whole(value: int) -> str:
            # The first digit names the kind of card and stays.
            body = digits[0] + str(value).zfill(width)
            return body + check_digit(body)

        # Numbers after the card then pass or fail together with it as before, so reversal finds the same card.
        after = check_digit(digits)
        value = self._permuted(f"card{width}", int(digits[1:-1]), 10**width, lambda v: check_digit(whole(v)) == after)
        new = iter(whole(value))
        return "".join(next(new) if c in _DIGITS else c for c in text)

    def _card_within(self, text: str, begin: int, end: int) -> tuple[int, int] | None:
        """Place of the longest valid card number that begins and ends at a separator."""
        groups = [m.span() for m in re.finditer(r"\d+", text[begin:end])]
        spans = [(begin + a, begin + b) for k, (a, _) in enumerate(groups) for _, b in groups[k:]]
        for a, b in sorted(spans, key=lambda s: s[0] - s[1]):
            digits = re.sub(r"\D", "", text[a:b])
            if len(digits) >= 13 and check_digit(digits[:-1]) == digits[-1] and digits.strip("0"):
                return a, b
        return None

    def _values(self, text: str, begin: int, end: int) -> Iterator[tuple[int, int, str, str]]:
        """(begin, end, kind, pseudonym) of each value in a part of the text."""
        while match := self.PATTERN.search(text, begin, end):
            kind, (first, begin) = match.lastgroup, match.span()
            new = getattr(self, kind)(match.group())
            if new is not None:
                yield first, begin, kind, new
            elif kind == "card":
                # The run may hold a card beside other numbers, such as its expiry date.
                inner = self._card_within(text, first, begin)
                following = re.compile(r"\d+").match(text, first).end()
                if inner is None:
                    begin = following
                    continue
                if inner[0] > first:
                    yield from self._values(text, following, inner[0])
                yield *inner, kind, self.card(text[slice(*inner)])
                begin = inner[1]

    def replace(self, text: str) -> tuple[str, list[tuple[int, int, str]]]:
        """The text with pseudonyms, and (begin, end, kind) of each in the new text."""
        if not re.search(r"[@0-9]", text):
            return text, []
        parts, found, size, at = [], [], 0, 0
        for begin, end, kind, new in self._values(text, 0, len(text)):
            parts += [text[at:begin], new]
            size += begin - at
            found.append((size, size + len(new), kind))
            size, at = size + len(new), end
        return "".join([*parts, text[at:]]), found


def pseudonymize(docs: DataFrame, key: bytes, reverse: bool = False) -> DataFrame:
    """(doc_id, text, found): texts with pseudonyms, and where they stand, as begin, end and kind.

    Cards, phone and identity numbers, IPv4 addresses, dates, e-mail addresses
    and secret keys are replaced; numbers that fail their validation stay.
    ``reverse`` with the same key restores the originals.  Null texts become
    empty.  Rows that repeat a doc_id are treated each by itself.
    """
    if len(key) < 16:
        raise ValueError("the key must have at least 16 bytes")
    kind = dict(docs.dtypes)["doc_id"]
    places = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def replace(batches):
        names = Pseudonyms(key, reverse)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for begin in range(0, len(texts), 1000):
                new = [names.replace(t.decode("utf-8", "replace")) for t in texts[begin : begin + 1000]]
                found = [[{"begin": a, "end": b, "kind": k} for a, b, k in f] for _, f in new]
                yield pa.record_batch(
                    [batch["doc_id"][begin : begin + 1000], pa.array([t for t, _ in new], pa.string()), pa.array(found, places)],
                    names=["doc_id", "text", "found"],
                )

    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(
        replace, f"doc_id {kind}, text string, found array<struct<begin:int,end:int,kind:string>>"
    )
