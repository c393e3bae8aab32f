"""Streaming building blocks on small made-up batches."""

from cardlake.streaming.sinks import VersionedSink


def test_versioned_sink_keeps_latest_value_and_compacts(spark, scratch_dir):
    sink = VersionedSink(f"{scratch_dir}/sink", ["k"])
    batch = lambda rows: spark.createDataFrame(rows, "k string, n bigint")
    sink.write_batch(batch([("a", 1), ("b", 1)]), 0)
    sink.write_batch(batch([("a", 2)]), 1)
    sink.write_batch(batch([("a", 2)]), 1)  # a replayed micro-batch
    assert sorted(map(tuple, sink.latest(spark).collect())) == [("a", 2), ("b", 1)]
    assert sink.compact(spark) == 1
    sink.write_batch(batch([("b", 5), ("c", 1)]), 2)
    assert sorted(map(tuple, sink.latest(spark).collect())) == [("a", 2), ("b", 5), ("c", 1)]
    assert sink.compact(spark) == 2
    assert sorted(map(tuple, sink.latest(spark).collect())) == [("a", 2), ("b", 5), ("c", 1)]


def test_change_stream_ignores_late_requests_and_replays(spark, scratch_dir):
    import datetime as dt

    from cardlake.operators import curate
    from cardlake.schemas import RAW_CUSTOMERS, RAW_PROFILE_CHANGES
    from cardlake.streaming import customer_changes as cc

    # Made-up customer and change requests.
    customers = curate.curate_customers(spark.createDataFrame(
        [(11, "ada", None, "okafor", "4000000000000011", "Alder Way", "1", "Town", "NY",
          "United States", "02101", 2000037, "ada@example.com", "2018-01-01T00:00:00Z")],
        RAW_CUSTOMERS))
    t0 = dt.datetime(2019, 1, 1)

    def request(seq, hours, email):
        row = {f.name: None for f in RAW_PROFILE_CHANGES.fields}
        row.update(CHANGE_SEQ=seq, SSN=11, CHANGE_KIND="email", EMAIL=email,
                   REQUESTED_AT=t0 + dt.timedelta(hours=hours))
        return row

    landing = f"{scratch_dir}/landing"
    legs = [[request(1, 5, "new@example.com")],
            [request(2, 4, "late@example.com"), request(1, 5, "new@example.com"),
             request(3, 6, "bad-address")]]
    for i, leg in enumerate(legs):
        spark.createDataFrame(leg, RAW_PROFILE_CHANGES).coalesce(1).write.mode("append").parquet(landing)
        cc.apply_change_stream(spark, landing, customers, f"{scratch_dir}/state",
                               f"{scratch_dir}/quarantine", f"{scratch_dir}/checkpoint")
    row = cc.current_customers(spark, customers, f"{scratch_dir}/state").first()
    assert row.CUST_EMAIL == "new@example.com"
    assert row.LAST_UPDATED is not None and row.LAST_UPDATED > dt.datetime(2018, 1, 1)
    rejected = cc.quarantined(spark, f"{scratch_dir}/quarantine").collect()
    assert [(r.CHANGE_SEQ, r.reasons) for r in rejected] == [(3, ["email_format"])]


def test_daily_totals_keep_their_state_on_disk(spark, scratch_dir):
    from cardlake.schemas import RAW_TRANSACTIONS
    from cardlake.streaming import transactions as st

    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(st.STATE_STORE, in_memory)

    def row(i, value):  # made-up transaction
        return {"CREDIT_CARD_NO": "4000000000000011", "DAY": 3, "MONTH": 2, "YEAR": 2018, "CUST_SSN": 11,
                "BRANCH_CODE": 1, "TRANSACTION_TYPE": "Gas", "TRANSACTION_VALUE": value, "TRANSACTION_ID": i}

    landing, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/checkpoint"
    for rows in ([row(1, 1.5), row(2, 2.0)], [row(3, 4.25)]):
        session.createDataFrame(rows, RAW_TRANSACTIONS).coalesce(1).write.mode("append").parquet(landing)
        st.daily_card_totals(session, landing, f"{scratch_dir}/sink", checkpoint)
    assert list(map(tuple, st.read_daily_card_totals(session, f"{scratch_dir}/sink").collect())) == [
        ("4000000000000011", "20180203", 3, 7.75)]
    settings = session.read.text(f"{checkpoint}/offsets/1").where("value LIKE '%stateStore.providerClass%'")
    assert st.STATE_ON_DISK in settings.first().value
    assert session.conf.get(st.STATE_STORE) == in_memory
