"""Anonymous releases and erasure of users."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import functions as F

from viewcraft.plans import privacy
from viewcraft.session import work_dir


def test_pseudonym_is_a_keyed_hash(spark):
    users = ["user_1", "", "é" * 80]
    got = spark.createDataFrame([(u,) for u in users], "u string").select(privacy.pseudonym(F.col("u"), "a secret")).collect()
    key = hashlib.sha256(b"a secret").digest()
    assert [r[0] for r in got] == [hmac.new(key, u.encode(), "sha256").hexdigest() for u in users]


def test_release_hides_users_and_rare_names(spark, odd_dir):
    one, two = (privacy.anonymized_sessions(spark, odd_dir, secret, min_viewers=3).toPandas() for secret in ("a", "b"))
    raw = spark.read.parquet(f"{odd_dir}/watch_sessions.parquet").toPandas().sort_values("created_at")
    shared = [c for c in one.columns if c != "viewer"]
    rows = lambda release: sorted(map(str, release[shared].itertuples(index=False)))
    assert rows(one) == rows(two)
    assert not set(one.viewer) & set(two.viewer) and not set(one.viewer) & set(raw.user_id)
    viewers = one.groupby("show_name").viewer.nunique()
    assert (viewers.drop("Other", errors="ignore") >= 3).all()
    assert len(one) <= raw.event_id.nunique()


def test_naming_takes_whole_ids(spark):
    # Made-up rows; the last three name nobody.
    texts = ["  user_1 ", '{"user_id":"user_1"', "/users/user_1/x?u=user_2", "a.b-c", "user_10", "xuser_1", "xa.b-c"]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "n int, a string, b string")
    found = rows.select(privacy.named_users(rows, ["user_2", "user_1", "user_1", "a.b-c", ""]).alias("ids")).collect()
    assert [sorted(r.ids) for r in found] == [["user_1"], ["user_1"], ["user_1", "user_2"], ["a.b-c"], [], [], []]


def test_second_erasure_removes_nothing(spark, small_dir):
    store, ids = work_dir(spark, "erasure"), ["user_000000002", "user_000000001"]
    first = privacy.erase_users(spark, small_dir, ids, store).collect()
    second = privacy.erase_users(spark, small_dir, ids[::-1] * 2, store).collect()
    assert first[0].rows_removed > 0 and first[0].users_found == 2
    for a, b in zip(first, second):
        assert a.rows_removed + a.rows_kept == spark.read.parquet(f"{small_dir}/{a.table_name}.parquet").count()
        assert (b.rows_removed, b.rows_kept, b.users_found) == (0, a.rows_kept, 0)
