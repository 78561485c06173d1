import base64
import gzip
import random
import tracemalloc
from urllib.parse import quote

from tickloom.llm.secrets import find_secrets, redact_secrets, scan_layers

# All credentials here are made up for the tests.
KEY = "AKIA" + "A1B2C3D4" * 2
HEX = "0123456789abcdef" * 2


def b64(data):
    return base64.b64encode(data).decode()


def test_layers_are_unwrapped_and_mapped_back():
    inner = f"key {KEY} end"
    for wrapped in (b64(inner.encode()), b64(gzip.compress(inner.encode())), b64(b64(inner.encode()).encode()),
                    quote(b64(gzip.compress(inner.encode())), safe="")):
        text = f"é before {wrapped} after"
        assert (9, 1, 9 + len(wrapped)) in scan_layers(text)
    escaped = "".join(f"\\u{ord(c):04x}" for c in KEY)
    assert (2, 1, 2 + len(escaped)) in scan_layers("x " + escaped)
    assert scan_layers("a=%70assword%3Dabcdef%21")[0] == (2, 0, 21)


def test_base_patterns(spark):
    rows = [(1, f'API_KEY: "abcdef" {KEY} {HEX}', "s"), (2, "password = abc token=", None), (3, None, None), (4, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in find_secrets(docs).collect()}
    assert found[1].base_spans == "assign:0:16,access:18:38,hex:39:71" and found[1].spans == found[1].base_spans
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 1, 1)
    assert found[2].base_spans == found[3].spans == found[4].spans == "" and found[3].redacted is None
    clean = {r.doc_id: r for r in redact_secrets(docs).collect()}
    assert clean[1].text == '[secret]" [secret] [secret]' and clean[1].spans == "s"
    assert clean[2].text == rows[1][1] and clean[3].text is None
    assert find_secrets(docs.limit(0)).count() == 0


def test_an_encoded_secret_is_found_at_every_place():
    part = b64(f"key {KEY} end".encode())
    spans = [(0, 1, len(part)), (len(part) + 5, 1, 2 * len(part) + 5)]
    assert scan_layers(f"{part} and {part}") == spans


def test_single_escaped_characters():
    for text in (r"token\u003dAbC123xyz", r"p\u0061ssword=hunter22", r'"p\u0061ssword": "hunter22'):
        assert scan_layers("a " + text) == [(2 + text.startswith('"'), 0, 2 + len(text))]


def test_layers_with_odd_bytes_blanks_and_prefixes():
    text = "name=caf%E9&token%3Dabcdef123456"
    assert scan_layers(text) == [(text.index("token"), 0, len(text))]
    for data in (f"key\t{KEY}".encode(), f"key {KEY}".encode("utf-16"), f"key {KEY}".encode("utf-16-be"),
                 b"\xff\xfe\xfd " + KEY.encode(), gzip.compress(f"key {KEY}".encode())):
        for prefix in ("", "data/", "a/bc/", "some-path/x_"):
            part = prefix + b64(data)
            assert (3, 1, 3 + len(part)) in scan_layers(f"at {part} end"), (data, prefix)


def test_a_long_line_takes_little_memory():
    line = '{"a": "\\u0041", "b": "' + "some words " * 300_000 + f'", "p\\u0061ssword": "hunter22{HEX}"}}'
    tracemalloc.start()
    found = scan_layers(line)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (line.index('p\\u0061'), 0, len(line) - 2) in found and peak < 20 * len(line)


def test_layers_against_a_replay(spark):
    """Secrets at random places of random layers are found, and plain words around them are not."""
    rng = random.Random(6)
    percent = lambda t: "".join(f"%{b:02X}" if rng.random() < 0.5 or b > 127 or b == 37 else chr(b) for b in t.encode()).replace(" ", "%20")
    escaped = lambda t: "".join(f"\\u{ord(c):04x}" if rng.random() < 0.5 or c == "\\" else c for c in t)
    layers = (percent, escaped, lambda t: b64(t.encode()), lambda t: b64(gzip.compress(t.encode())))
    rows, expected = [], {}
    for i in range(60):
        part = f"é key {KEY} end" if i % 3 else "é key and nothing else at the end"
        for wrap in rng.choices(layers, k=rng.randint(1, 4)):
            part = wrap(part)
        before = "words " * rng.randint(0, 5)
        rows.append((i, f"{before}{part} after"))
        expected[i] = (len(before), len(before) + len(part)) if i % 3 else None
    for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        spans = [tuple(map(int, s.split(":")[1:])) for s in r.spans.split(",") if s.startswith("access")]
        if expected[r.doc_id]:
            start, end = expected[r.doc_id]
            assert spans and all(start <= a < b <= end for a, b in spans), r
        else:
            assert not spans


def test_wrapped_and_large_layers_are_read_whole():
    rng = random.Random(2)
    noise = " ".join(str(rng.random()) for _ in range(300))
    for data in (f"{'some words ' * 4}{KEY} end".encode(), gzip.compress(f"{noise} {KEY}".encode())):
        wrapped = base64.encodebytes(data).decode().strip()
        assert (5, 1, 5 + len(wrapped)) in scan_layers(f"See:\n{wrapped}\nand more")
    large = b64(gzip.compress(("é word " * 2_500_000 + KEY).encode()))
    assert scan_layers(large) == [(0, 1, len(large))]
