"""Raw rating lines and coordinate cells: parsing rules, rejects and matrix building."""

from stratafactor.sources import cells as cs
from stratafactor.sources import lines as ls

LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"

# Made-up raw lines covering each parsing rule.
LINES = [
    "a,b,3,2005", '"a",b,3', ",b,3", "a,b,3.5", "a,b", "a,b,", "", "a,b,NaN",
    "user,movie,rating", "a,b, 4", "a,b,2\r", "a,b,four", "a,b,-1",
]


def _lines(spark):
    return spark.createDataFrame(
        [(i, "ratings_000_0000.csv", i + 1, t) for i, t in enumerate(LINES)], LINE_SCHEMA
    )


def test_accepted_lines(spark):
    got = {r.seq: (r.user_id, r.item_id, r.rating) for r in ls.parse_rating_lines(_lines(spark)).collect()}
    assert got == {
        0: ("a", "b", 3.0), 1: ('"a"', "b", 3.0), 2: ("", "b", 3.0), 3: ("a", "b", 3.5),
        9: ("a", "b", 4.0), 10: ("a", "b", 2.0), 12: ("a", "b", -1.0),
    }


def test_rejected_lines(spark):
    got = {r.line_id: r.reason for r in ls.rating_line_rejects(_lines(spark)).collect()}
    assert got == {4: "too_few_fields", 5: "bad_rating", 6: "blank", 7: "bad_rating",
                   8: "bad_rating", 11: "bad_rating"}


def test_file_summary_adds_up(spark):
    r = ls.rating_file_summary(_lines(spark)).first()
    assert r.n_lines == len(LINES) == r.n_accepted + r.n_blank + r.n_too_few_fields + r.n_bad_rating
    assert r.n_extra_fields == 1


CELL_SCHEMA = "row_no bigint, col_no bigint, value double"
# Cell (1,1) appears twice and cell (2,2) is an explicit zero.
F3 = [(1, 1, 2.0), (1, 1, 3.0), (1, 2, 3.0), (2, 1, 4.0), (2, 2, 0.0), (2, 3, 1.0),
      (3, 2, 2.0), (3, 3, 5.0), (4, 1, 1.0), (4, 3, 4.0)]


def test_entries_sum_repeats_and_observed_drop_zeros(spark):
    acc = cs.accepted_cells(spark.createDataFrame(F3, CELL_SCHEMA))
    ent = {(r.row_idx, r.col_idx): (r.value, r.entries) for r in cs.sparse_entries(acc).collect()}
    assert ent[(0, 0)] == (5.0, 2) and ent[(1, 1)] == (0.0, 1) and len(ent) == 9
    obs = cs.observed_entries(cs.sparse_entries(acc)).collect()
    assert len(obs) == 8
    p = cs.matrix_profile(acc).first()
    assert (p.n_rows, p.n_cols, p.n_entries, p.n_cells, p.n_nonzero) == (4, 3, 10, 9, 8)


def test_cell_rejects(spark):
    rows = F3 + [(0, 1, 1.0), (2, 2, None), (2, 2, None), (3, 1, float("nan"))]
    got = sorted(r.reason for r in cs.cell_rejects(spark.createDataFrame(rows, CELL_SCHEMA)).collect())
    assert got == ["bad_index", "nan_value", "null_value", "null_value"]


def test_text_files_keep_line_order(spark, scratch):
    path = f"{scratch}/ratings_001.csv"
    with open(path, "w") as fh:
        fh.write("u1,m1,5\nu2,m1,3\nbad\nu3,m2,4\n")
    lines = ls.read_line_files(spark, path).orderBy("line_id").collect()
    assert [(r.line_id, r.line_no, r.line) for r in lines] == [
        (0, 1, "u1,m1,5"), (1, 2, "u2,m1,3"), (2, 3, "bad"), (3, 4, "u3,m2,4")]
