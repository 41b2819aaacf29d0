"""Plan shape: the decode path stays in the JVM, shuffles only to de-duplicate, and scans prune."""

from feedweave.plans import landed, topic


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flatten_runs_without_python_and_one_shuffle(spark, sf001):
    for job in (topic.price_rows, topic.blocktip_rows, topic.fee_rows, topic.decode_envelopes):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert plan.count("Exchange hashpartitioning") == 1, plan


def test_decode_parses_each_envelope_once(spark, sf001):
    plan = _plan(topic.price_rows(spark, sf001))
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert all("parseJson" not in line for line in filters), filters


def test_landed_scans_prune_columns_and_push_filters(spark, sf001):
    plan = _plan(landed.first_sighting_per_block_height(spark, sf001))
    assert "PushedFilters: [IsNotNull(block_height), GreaterThan(block_height,0)]" in plan
    assert "ReadSchema: struct<event_time:timestamp_ntz,block_height:bigint,block_hash:string>" in plan


def test_decode_and_flatten_alone_do_not_shuffle(spark, sf001):
    from feedweave.feeds import FEES
    from feedweave.operators import decode as D
    from feedweave.operators import flatten as FL
    from feedweave.sources.topic import read_topic

    raw = read_topic(spark, f"{sf001}/feed_messages.parquet")
    for df in (FL.flatten_feed(D.classify(raw), FEES), D.classify(raw)):
        plan = _plan(df)
        assert "Exchange" not in plan and "Python" not in plan
