"""Bank-text jobs against plain Python over the whole sample tables."""

import collections
import decimal
import os
import re

import pyarrow.parquet as pq
import pytest
from mallsense.plans import jobs

BANK = re.compile(r"【(\w+行)】|\[(\w+行)\]")
NUMBER = re.compile(r"[0-9]+(?:[.,][0-9]+)*")


def amount_in(text):
    """The first number that reads as an amount, judged part by part."""
    for number in NUMBER.findall(text):
        whole, dot, cents = number.rpartition(".")
        head, *groups = whole.split(",")
        if dot and len(cents) == 2 and cents.isdigit() and "." not in whole and all(len(g) == 3 for g in groups) and (
                not groups or len(head) <= 3 and head[0] != "0"):
            return decimal.Decimal(whole.replace(",", "") + "." + cents)
    return None


def parse(msg):
    payment = any(w in msg for w in ("支付", "支出", "支取", "扣款"))
    m = BANK.search(msg)
    bank = (m.group(1) or m.group(2)) if m else ("工商银行" if "工行" in msg else None)
    if bank and "农行" in bank:
        bank = "农业银行"
    amount = amount_in(msg)
    ok = payment and bank is not None and amount is not None
    return payment, bank if ok else None, amount if ok else None, ok


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_payments_and_characters_match_python(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    table = pq.read_table(os.path.join(folder, "bank_messages.parquet")).to_pylist()
    want = {r["msg_id"]: parse(r["msg"]) for r in table}
    got = {r["msg_id"]: (r["is_payment"], r["bank"], r["amount"], r["ok"])
           for r in jobs.extract_payments(spark, folder).collect()}
    assert got == want
    counts = collections.Counter()
    for r in table:
        counts.update(r["msg"])
    chars = {r["ch"]: r["cnt"] for r in jobs.message_character_counts(spark, folder).collect()}
    assert chars == dict(counts)
