"""Made-up credentials and look-alikes with labels, to learn from where no reviewer has labelled findings.

All values are random. Every kind of text that a scan may take for a credential has a
template: what stands before the value, the value, and what stands after it.
"""

import random
import string
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

HEX = "0123456789abcdef"
LETTERS_DIGITS = string.ascii_letters + string.digits
NAMES = ("token", "secret", "api_key", "access-key", "password", "auth_token", "client_secret", "pwd", "credential", "apikey")
ASSIGNED = (' = "', '="', ": ", "=", ": '", " := `", ' => "')


class Example(NamedTuple):
    """A text with one value, from character ``start`` to ``end``; ``label`` is 1 for a credential."""

    text: str
    path: str
    start: int
    end: int
    label: int
    kind: str


def _some(r: random.Random, signs: str, least: int, most: int = 0) -> str:
    return "".join(r.choice(signs) for _ in range(r.randint(least, max(least, most))))


def _named(r: random.Random, value: str) -> tuple[str, str, str]:
    before = r.choice(NAMES) + r.choice(ASSIGNED)
    return before, value, before[-1] if before[-1] in "\"'`" else ""


def _word(r: random.Random, words: Sequence[str]) -> str:
    return r.choice(words)


CREDENTIALS = {
    "hex": lambda r, w: _named(r, _some(r, HEX, r.choice([16, 32, 40, 64]))),
    "base64": lambda r, w: _named(r, _some(r, LETTERS_DIGITS + "+/", 20, 90) + r.choice(["", "=", "=="])),
    "prefixed": lambda r, w: _named(r, f"{_some(r, string.ascii_lowercase, 2, 4)}_{_some(r, LETTERS_DIGITS, 24, 40)}"),
    "letters": lambda r, w: _named(r, _some(r, string.ascii_letters, 16, 40)),
    "web token": lambda r, w: _named(r, "eyJ" + ".".join(_some(r, LETTERS_DIGITS + "_-", n, 3 * n) for n in (20, 60, 40))),
    "long": lambda r, w: _named(r, _some(r, LETTERS_DIGITS, 200, 900)),
    "password": lambda r, w: _named(r, _some(r, LETTERS_DIGITS + "!@#$%^&*?", 8, 16)),
    "bearer": lambda r, w: ("Authorization: Bearer ", _some(r, LETTERS_DIGITS + "_-", 24, 60), ""),
    "key block": lambda r, w: ("", "-----BEGIN PRIVATE KEY-----\n" + "\n".join(_some(r, LETTERS_DIGITS + "+/", 64) for _ in range(r.randint(2, 20))) + "\n-----END PRIVATE KEY-----", ""),
}
LOOK_ALIKES = {
    "uuid": lambda r, w: (r.choice(["id ", "request ", "order: "]), str(uuid.UUID(int=r.getrandbits(128))), ""),
    "checksum": lambda r, w: (r.choice(["sha256: ", "md5 ", "commit ", "etag "]), _some(r, HEX, r.choice([32, 40, 64])), ""),
    "number": lambda r, w: (r.choice(["card ", "account: ", "", "phone = "]), _some(r, string.digits, 12, 20), ""),
    "words": lambda r, w: ("", r.choice("-_/.").join(_word(r, w) for _ in range(r.randint(3, 6))), ""),
    "named words": lambda r, w: _named(r, r.choice([" ", "-", "_", ""]).join(_word(r, w) for _ in range(r.randint(1, 3)))),
    "long word": lambda r, w: ("", "".join(_word(r, w) for _ in range(r.randint(3, 5))), ""),
    "example": lambda r, w: (r.choice(["example ", "sample ", "dummy "]) + (n := _named(r, _some(r, LETTERS_DIGITS, 16, 40)))[0], n[1], n[2]),
    "placeholder": lambda r, w: _named(r, r.choice(["changeme", "xxxxxxxxxxxx", "your-key-here", "placeholder", "************", "<password>"])),
    "version": lambda r, w: (f"{_word(r, w)} ", f"v{r.randint(0, 9)}.{r.randint(0, 40)}.{r.randint(0, 40)}-build.{r.randint(1000, 99999)}", ""),
    "named number": lambda r, w: _named(r, _some(r, string.digits, 1, 4)),
    "call": lambda r, w: (f"{r.choice(NAMES)} = ", f"{_word(r, w)}_{_word(r, w)}.{_word(r, w)}()", ""),
    "rule": lambda r, w: ("-" * r.randint(0, 3), r.choice("-_.") * r.randint(12, 60), ""),
}


def made_up_findings(words: Sequence[str], each: int = 150, seed: int = 7, kinds: Iterable[str] | None = None) -> list[Example]:
    """``each`` examples of every kind, or of those named, among ordinary ``words``."""
    words = list(words) or ["word", "other", "plain"]
    chosen = {**CREDENTIALS, **LOOK_ALIKES} if kinds is None else {k: {**CREDENTIALS, **LOOK_ALIKES}[k] for k in kinds}
    examples = []
    for kind, template in chosen.items():
        r = random.Random(f"{seed} {kind}")
        for _ in range(each):
            before, value, after = template(r, words)
            start = " ".join(r.choice(words) for _ in range(r.randint(0, 8))) + r.choice([" ", "\n", "  "]) + before
            rest = after + r.choice([" ", "\n", ""]) + " ".join(r.choice(words) for _ in range(r.randint(0, 8)))
            path = r.choice(["", "web", "src/app.py", "notes.txt", "config.yaml"])
            examples.append(Example(start + value + rest, path, len(start), len(start) + len(value), int(kind in CREDENTIALS), kind))
    return examples
