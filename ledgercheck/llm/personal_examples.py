"""Generated sentences that do or do not hold personal data, for training.

All names and numbers are random.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

WORDS = "the report says that we met near a small house and then went on with other work because it was late".split()
BEFORE = {
    "email": ("write to", "mail", "contact:", "my address is", ""),
    "ip": ("host", "server at", "client", "from", ""),
    "card": ("card", "visa", "pay with", "credit card:", ""),
    "phone": ("call", "tel.", "phone:", "fax", "mobile", "ring me on", ""),
    "secret": ('token = "', "api_key:", "password is", "PASSWORD=", "secret_key = '", "Authorization: Bearer", "access token:", "passphrase:", "db_pwd="),
    "": ("order", "invoice", "isbn", "version", "pages", "date", "ref", "no.", "", "", ""),
}


def labelled_examples(count: int, seed: int = 0) -> Iterator[tuple[str, tuple[int, int], str]]:
    """Texts with the span of one item and its kind; the kind is empty for decoys."""
    draws = random.Random(seed)
    for _ in range(count):
        kind = draws.choice(("email", "ip", "card", "phone", "secret", "", "", "", "", ""))
        item = _decoy(draws) if not kind else _ITEMS[kind](draws)
        lead = " ".join([*draws.choices(WORDS, k=draws.randint(0, 8)), draws.choice(BEFORE[kind])]).strip()
        lead += " " * (bool(lead) and lead[-1] not in "\"'=")
        yield lead + item + draws.choice((" ", ". ", ", ")) + " ".join(draws.choices(WORDS, k=5)), (len(lead), len(lead) + len(item)), kind


def _digits(draws: random.Random, n: int) -> str:
    return str(draws.randint(1, 9)) + "".join(draws.choices("0123456789", k=n - 1))


def _email(draws: random.Random) -> str:
    name, host = ("".join(draws.choices("abcdefghijklmnoprstuvw", k=draws.randint(3, 9))) for _ in range(2))
    at, dot = draws.choice(((" (at) ", " (dot) "), ("[at]", "[dot]"), (" at ", " dot "), ("(at)", "."), (" [at] ", "."), ("@", " dot "), (" at ", ".")))
    return name + at + host + dot + draws.choice(("com", "org", "net", "de", "fr"))


def _ip(draws: random.Random) -> str:
    return draws.choice(("[.]", " . ", "(.)", ". ")).join(str(draws.randint(1, 255)) for _ in range(4))


def _card(draws: random.Random) -> str:
    body = _digits(draws, 15)
    total = sum(int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(body))
    body += str(-total % 10)
    return draws.choice((".", "/", "  ", " - ")).join(body[k : k + 4] for k in range(0, 16, 4))


def _phone(draws: random.Random) -> str:
    a, b, c = (_digits(draws, n) for n in (3, 3, 4))
    return draws.choice((f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"0{a} {b}{c}", f"0{a}/{b}{c}", f"{a} {b} {c}", f"0{a[:2]} {b} {c}"))


def _code(draws: random.Random, characters: str, *lengths: int) -> str:
    return "".join(draws.choices(characters, k=draws.choice(lengths) - 2)) + draws.choice("0123456789") + draws.choice("abcdef")


def _secret(draws: random.Random) -> str:
    hexadecimal = _code(draws, "0123456789abcdef", 32, 40, 64)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    return draws.choice((hexadecimal, hexadecimal.upper(), _code(draws, letters, 20, 24, 36), _code(draws, letters + "/+", 40, 44), _code(draws, letters + "!#%*", 9, 12, 14)))


def _decoy(draws: random.Random) -> str:
    year, n = draws.randint(1900, 2030), lambda low, high: draws.randint(low, high)
    return draws.choice((
        f"{year}-{n(10, 12)}-{n(10, 28)}", f"{n(10, 28)}.{n(10, 12)}.{year}", f"{n(10, 28)}/{n(10, 12)}/{year}", f"{year}-{year + n(1, 9)}",
        f"978-{n(1, 9)}-{_digits(draws, 2)}-{_digits(draws, 6)}-{n(0, 9)}", _digits(draws, 16), _digits(draws, n(7, 19)),
        f"{n(256, 999)}.{n(256, 999)}.{n(1, 9)}.{n(1, 99)}", f"{year}-{n(10, 12)}-{n(10, 28)} {n(10, 23)}-{n(10, 59)}",
        f"{n(1, 99)} {n(100, 999)} {n(100, 999)}.{n(10, 99)}", "noon at home dot dot dot", " ".join(str(n(1, 99)) for _ in range(6)),
        draws.choice(("commit ", "sha1 ", "md5: ", "checksum = ", "ETag: ")) + _code(draws, "0123456789abcdef", 32, 40, 64),
        "uuid " + "-".join(_code(draws, "0123456789abcdef", k) for k in (8, 4, 4, 4, 12)), f"file {draws.choice(WORDS)}_{draws.choice(WORDS)}_{year}_final_version",
        f"{draws.choice(WORDS)}-{draws.choice(WORDS)}-{draws.choice(WORDS)}-{year}-edition", f"the key is {draws.choice(WORDS)}", "password: required",
        f"{draws.choice(('buy it', 'see more', 'we met', 'look'))} at {draws.choice(WORDS)}{draws.choice(WORDS)}.com", f"token{n(1, 9)} of the language model",
        "-".join(_digits(draws, 4) for _ in range(4)), f"{_digits(draws, 5)}-{_digits(draws, 4)}",
    ))


_ITEMS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "secret": _secret}
