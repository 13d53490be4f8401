"""A small labelled table of personal details, for fitting the random field.

Every text is made up from a seed.  A detail stands in one of the ways people
write it, after a word that announces it or after none, among other words and
among numbers that are nobody's.  The labels say what was put where, so the
table also holds what no fixed pattern finds: telephone numbers without ``+``,
mistyped cards, addresses at domains with an umlaut.
"""

from __future__ import annotations

import random

Labelled = tuple[str, list[tuple[int, str, int]]]  # a text and its details as (start, kind, end)

#: How details and other numbers are written: 0 is any digit, N a number up to 255, h a hex digit, w a made-up word.
EMAILS = ("w@w.example", "w.w@w0.example", "w00@w.w.example", "w@wüw.example", "w_w@wéw.example", "w+w@w.example")
ADDRESSES = ("N.N.N.N",)
CARDS = ("0000000000000000", "0000 0000 0000 0000", "0000-0000-0000-0000", "0000 000000 00000")
PHONES = ("+1 (000) 555-0000", "(000) 555-0000", "000-555-0000", "+00 00 0000000", "+00 000 000 000", "+00 (0)00 0000-000",
          "(000) 000-0000", "1-000-555-0000")
LOCAL_PHONES = ("555-0000", "000 0000", "0000 000000", "000 0000 0000", "00 00 00 00 00", "000/0000000", "00000 000000",
                "0000000000", "000 000 000")
NUMBERS = ("0", "00", "000", "2000", "0000", "00000", "0,000", "0,000,000", "0.0", "0.0.0", "00.00.2000", "00/00/2000", "2000-00-00",
           "00:00", "2000-2000", "$000", "00%", "0th", "w0", "w-0000", "00000000", "000000000000", "978-0-00-000000-0", "@w",
           '"hhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh"')

#: Words that announce a telephone number, a card, or a number that is nobody's, in four languages.
PHONE_WORDS = ("call", "phone", "telephone", "tel", "mobile", "cell", "fax", "ring", "dial", "text", "telefon", "handy", "mobil", "anrufen",
               "rufnummer", "téléphone", "portable", "appelez", "teléfono", "móvil", "llame", "whatsapp")
CARD_WORDS = ("card", "visa", "mastercard", "amex", "credit", "debit", "karte", "kreditkarte", "carte", "tarjeta")
OTHER_WORDS = ("order", "invoice", "tracking", "serial", "isbn", "item", "part", "model", "batch", "reference", "parcel", "version", "page",
               "bestellung", "rechnung", "sendung", "commande", "facture", "colis", "pedido", "factura", "envío")
LINKS = ("", "", ":", " no.", " number", " is", " at", " nr.", " on")

#: Kind (none: nobody's), words before it, and forms; a bare local number is only a telephone number if it is announced.
CASES = (
    ("email", (), EMAILS), ("ip", (), ADDRESSES), ("card", (), CARDS), ("card", CARD_WORDS, CARDS), ("phone", (), PHONES),
    ("phone", PHONE_WORDS, PHONES + LOCAL_PHONES), ("phone", PHONE_WORDS, LOCAL_PHONES), ("", (), NUMBERS), ("", (), NUMBERS + LOCAL_PHONES),
    ("", PHONE_WORDS + CARD_WORDS, NUMBERS[:20]), ("", OTHER_WORDS, NUMBERS + LOCAL_PHONES), ("", OTHER_WORDS, CARDS),
)


def _word(rng: random.Random) -> str:
    return "".join(rng.choice("abcdefghiklmnoprstuvz") for _ in range(rng.randint(2, 8)))


def _written(form: str, rng: random.Random) -> str:
    fill = {"0": lambda: rng.choice("0123456789"), "N": lambda: str(rng.randrange(256)), "h": lambda: rng.choice("0123456789abcdef"),
            "w": lambda: _word(rng)}
    return "".join(fill[c]() if c in fill else c for c in form)


def labelled_table(rows: int = 2000, seed: int = 7) -> list[Labelled]:
    """``rows`` made-up texts with one to four details or other numbers each; the same ones for the same seed."""
    rng, table = random.Random(seed), []
    for _ in range(rows):
        text, details = _word(rng), []
        for _ in range(rng.randint(1, 4)):
            kind, before, forms = rng.choice(CASES)
            text += "".join(f" {_word(rng)}" for _ in range(rng.choice((0, 1, 2, 3, 5))))
            if before:
                announced = rng.choice(before) + rng.choice(LINKS)
                text += f" {rng.choice((announced, announced.capitalize()))}"
            start = len(text) + 1
            text += f" {_written(rng.choice(forms), rng)}"
            if kind:
                details.append((start, kind, len(text)))
            text += rng.choice(("", "", "", ".", ","))
        table.append((text + "".join(f" {_word(rng)}" for _ in range(rng.randrange(3))), details))
    return table
