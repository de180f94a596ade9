"""Factor text reads back to the same vectors; reach estimates keep their stated error."""

import os

from pyspark.sql import functions as F
from stratafactor.plans import reports
from stratafactor.session import read_table


def test_exported_factor_text_holds_every_vector(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    found = sorted(
        (r.side, r.idx, [float(x) if x else None for x in r.line.split(",")]) for r in reports.export_factor_text(spark, folder).collect()
    )
    want = []
    for side in ("item", "user"):
        rows = read_table(spark, folder, f"{side}_factors").where("features is not null").collect()
        want += [(side, k, list(r.features)) for k, r in enumerate(sorted(rows, key=lambda r: r[f"{side}_id"].encode()))]
    assert [f[:2] for f in found] == [w[:2] for w in want]
    assert sorted(f[2] for f in found) == sorted(w[2] for w in want)


def test_estimated_reach_is_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    valid = read_table(spark, folder, "ratings").where("rating is not null and not isnan(rating)")
    users = valid.groupBy("item_id").agg(F.count_distinct("user_id").alias("n_users"))
    found = reports.approximate_item_reach(spark, folder).join(users, "item_id", "full").toPandas()
    assert len(found) > 0 and found.n_users.notna().all() and found.n_users_est.min() >= 1
    assert ((found.n_users_est - found.n_users).abs() <= 0.05 * found.n_users).mean() >= 0.95
