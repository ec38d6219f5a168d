"""Secret spans in small texts.  All credentials here are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import string

from riverbank.llm import secret_scan


def made_up(length, letters=string.ascii_letters + string.digits):
    """A random string that looks like a key."""
    return "".join(random.Random(length).choices(letters, k=length))


def slow_base(text):
    found = []
    for m in re.finditer(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|"""
                         r"""[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 6:
            found.append(("assign", m.start(), m.end()))
    found += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def check(docs):
    rows = secret_scan.scan_secrets(docs).collect()
    for row in rows:
        base = [(s.kind, s.start, s.end) for s in row.secrets if s.kind != "novel"]
        assert base == slow_base(row.text or ""), row.text
    return {row.doc_id: row.secrets for row in rows}


def test_odd_texts(documents):
    found = check(documents([
        None, "", "nothing here", "PassWord = 'hunter2hunter2' token:abc secret: token: abcdef", "AKIA" + "Q7" * 8 + " AKIAAKIA1",
        "\U0001f600 é " + "0123456789abcdef" * 3, "toKen = abcdefgh paſsword=abcdefgh",
        "authorization key qZ8xV2mK9pL4wR7tY1uB3nC6 end", "the key authentication_authorization_settings1 is ordinary",
        ("filler " * 20000) + "secret=abcdef123"]))
    assert [s.kind for s in found[7]] == ["novel"]
    assert not found[8] and not found[2]


def test_documents(spark, sf001):
    check(spark.read.parquet(os.path.join(sf001, "documents.parquet")))


def test_secrets_are_masked(spark, documents):
    docs = secret_scan.scan_secrets(documents(["a token = abcdef0123456789abcdef0123456789 b", None, "plain"]))
    from pyspark.sql import functions as F
    masked = docs.select("doc_id", secret_scan.mask_secrets(F.col("text"), F.col("secrets")).alias("t")).orderBy("doc_id")
    assert [row.t for row in masked.collect()] == ["a [SECRET] b", None, "plain"]
    assert secret_scan.scan_secrets(documents(["x"]).limit(0)).count() == 0


def test_long_tokens_are_found_and_masked_to_their_end(documents):
    signed = ".".join(made_up(length) for length in (36, 300, 43))  # shaped like a signed token, made up for the test
    docs = secret_scan.scan_secrets(documents([f"Authorization: Bearer {signed} end"]))
    assert [(s.kind, s.start, s.end) for s in docs.first().secrets] == [("novel", 22, 22 + len(signed))]
    assert docs.select(secret_scan.mask_secrets(docs["text"], docs["secrets"])).first()[0] == "Authorization: Bearer [SECRET] end"


def test_every_candidate_near_a_sensitive_word_is_measured(documents):
    first, second, third = made_up(32), made_up(33), made_up(34)  # all keys here are made up for the test
    letters = made_up(30, string.ascii_letters)
    texts = {
        f"recovery keys {first}, {second}, {third}": [first, second, third],
        f"the token for configuration-service is {first}": [first],
        f"the private key {letters} has no digit": [letters],
        f"key {first}, again {first}": [first, first],
        f"signature={first}": [first],
        f"the keys\n{first}": [first],
        f"key {'far ' * 20}{first}": [],
        "the token for internationalization of responsibilities": [],
    }
    for row in secret_scan.scan_secrets(documents(list(texts))).collect():
        assert [row.text[s.start:s.end] for s in row.secrets if s.kind == "novel"] == texts[row.text], row.text


def novel_parts(docs):
    return {row.text: [row.text[s.start:s.end] for s in row.secrets if s.kind == "novel"]
            for row in secret_scan.scan_secrets(docs).collect()}


def test_secrets_on_the_next_lines(documents):
    base64 = string.ascii_letters + string.digits + "+/"
    lines = [made_up(64, base64), made_up(64, base64)[::-1], made_up(22, base64) + "=="]
    key, indented, written = "\n".join(lines), "\n    ".join(lines), "\\n".join(lines)
    short = "k3Yw0rD9x"
    texts = {  # all keys here are made up for the test
        f"-----BEGIN PRIVATE KEY-----\n{key}\n-----END PRIVATE KEY-----\nplain words": [key],
        f"tls:\n  key: |\n    {indented}\n  port: 8080": [indented],
        f'{{"private_key": "-----BEGIN PRIVATE KEY-----\\n{written}\\n-----END"}}': [written],
        f"password: >\n  {short}\nname: x": [short],
        f'{{"auth_key":\n  "{short}"}}': [short],
        "the key:\n  understanding of responsibilities": [],
        "The key to all this\nis patience, and authorship2024 of letters": [],
    }
    found = novel_parts(documents(list(texts)))
    for text, expected in texts.items():
        # Written-out line breaks leave their letter at the start of the string.
        assert [part.removeprefix("n") for part in found[text]] == expected, text


def test_ordinary_texts_stay(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("text is not null")
    found = novel_parts(docs)
    assert sum(bool(parts) for parts in found.values()) <= 0.05 * len(found)
