"""The Spark decoder and flatten against the plain-Python statement of the rules."""

import pandas as pd
import pytest

from feedweave.feeds import BLOCKTIP, FEES, PRICE
from feedweave.operators import decode as D
from feedweave.operators import flatten as FL
from feedweave.sources.topic import read_topic, unique_records
from tests import python_decoder as R


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def topic(request, spark):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), request.param)
    recs = unique_records(read_topic(spark, f"{folder}/feed_messages.parquet"))
    cls = D.classify(recs).cache()
    pdf = recs.toPandas()
    yield cls, pdf
    cls.unpersist()


def test_classification_matches(topic):
    cls, pdf = topic
    got = cls.select("msg_partition", "msg_offset", "outcome", "reason", "source", "timestamp_ms", "payload").toPandas()
    got = got.set_index(["msg_partition", "msg_offset"]).sort_index()
    exp_rows = []
    for r in pdf.itertuples(index=False):
        outcome, reason, source, ts, payload, _ = R.decode(r.msg_value)
        exp_rows.append((r.msg_partition, r.msg_offset, outcome, reason, source, ts, payload))
    exp = pd.DataFrame(exp_rows, columns=["msg_partition", "msg_offset", "outcome", "reason", "source", "timestamp_ms", "payload"])
    exp = exp.set_index(["msg_partition", "msg_offset"]).sort_index()
    assert len(got) == len(exp)
    mism = (got["outcome"] != exp["outcome"]) | (got["reason"].fillna("") != exp["reason"].fillna(""))
    assert not mism.any(), got[mism].join(exp[mism], rsuffix="_exp").head(20).to_string()
    ok = exp["outcome"] == "ok"
    assert (got.loc[ok, "source"] == exp.loc[ok, "source"]).all()
    assert (got.loc[ok, "timestamp_ms"].astype("int64") == exp.loc[ok, "timestamp_ms"].astype("int64")).all()
    assert (got.loc[ok, "payload"] == exp.loc[ok, "payload"]).all()


def _expected_feed_rows(pdf, tag):
    rows = []
    for r in pdf.itertuples(index=False):
        outcome, _, source, ts, _, obj = R.decode(r.msg_value)
        if outcome == "ok" and source == tag:
            rows.append((r.msg_partition, r.msg_offset, ts, obj))
    return rows


def test_price_rows_match(topic):
    cls, pdf = topic
    got = FL.flatten_feed(cls, PRICE).toPandas()
    exp = _expected_feed_rows(pdf, "price")
    assert len(got) == len(exp)
    exp_prices = sorted(R.to_number(R.get_path(o, "bitcoin.usd") if o is not R.MISSING else R.MISSING, R.INT_RANGE) for *_, o in exp)
    assert sorted(got["usd_price"].tolist()) == exp_prices
    exp_hours = sorted(R.hour_key(R.event_time(ts)) for _, _, ts, _ in exp)
    assert sorted(got["event_hour"].tolist()) == exp_hours
    assert got["usd_price"].notna().all()


def test_blocktip_rows_match(topic):
    cls, pdf = topic
    got = FL.flatten_feed(cls, BLOCKTIP).toPandas()
    exp = _expected_feed_rows(pdf, "blocktip")
    heights = sorted(R.to_number(R.get_path(o, "height") if o is not R.MISSING else R.MISSING, R.LONG_RANGE) for *_, o in exp)
    assert sorted(got["block_height"].tolist()) == heights
    texts = [R.text_of(R.get_path(o, "hash") if o is not R.MISSING else R.MISSING) for *_, o in exp]
    known = sorted(t for t in texts if t is not None)
    got_hashes = sorted(h for h in got["block_hash"].tolist())
    assert all(t in got_hashes for t in known)
    assert got["block_hash"].notna().all()


def test_fee_rows_match(topic):
    cls, pdf = topic
    got = FL.flatten_feed(cls, FEES).toPandas()
    exp = _expected_feed_rows(pdf, "fees")
    for col in FEES.columns:
        vals = sorted(R.to_number(R.get_path(o, col.json_path) if o is not R.MISSING else R.MISSING, R.INT_RANGE) for *_, o in exp)
        assert sorted(got[col.name].tolist()) == vals, col.name


def test_cents_match(topic):
    cls, pdf = topic
    got = FL.price_rows_with_cents(cls).toPandas()
    exp = _expected_feed_rows(pdf, "price")
    vals = sorted(R.to_double(R.get_path(o, "bitcoin.usd") if o is not R.MISSING else R.MISSING) for *_, o in exp)
    assert sorted(got["bitcoin_usd"].tolist()) == pytest.approx(vals)
