import datetime as dt
import io
import zipfile

from pitlake.jobs import store_jobs as sj
from pitlake.sources import archives as ar
from pitlake.store.writers import read_fundamentals

ROOT = "landing/financial-statements"


def listing(spark, paths):
    return spark.createDataFrame([(p, 1, dt.datetime(2024, 1, 1)) for p in paths], "path string, bytes bigint, modified timestamp")


def test_completeness_pending_and_calendar(spark):
    lst = listing(spark, [
        f"{ROOT}/2023q4/sub.txt", f"{ROOT}/2023q4/num.txt", f"{ROOT}/2023q4/tag.txt", f"{ROOT}/2023q4/pre.txt",
        f"{ROOT}/2024q1/sub.txt", f"{ROOT}/2023q4.zip", f"{ROOT}/_staging/num.txt.part", f"{ROOT}/2024q1x/sub.txt",
    ])
    comp = {r.quarter: (r.complete, r.missing) for r in ar.quarter_completeness(lst).collect()}
    assert comp == {"2023q4": (True, []), "2024q1": (False, ["num.txt", "tag.txt"])}
    assert [r.quarter for r in ar.pending_quarters(lst).collect()] == ["2023q4"]
    assert ar.pending_quarters(lst, ["2023q4"]).count() == 0
    cal = {r.quarter: r.landed for r in ar.quarter_calendar(spark, lst, "2023q4", "2024q1", dt.date(2024, 5, 20)).collect()}
    assert cal == {"2023q4": True, "2024q1": False}
    # The last month of 2024q1 starts 2024-03-01; its data set is due 45 days later.
    due = ar.quarter_calendar(spark, lst, "2024q1", "2024q1", dt.date(2024, 4, 14)).count()
    assert due == 0
    assert ar.quarter_calendar(spark, lst, "2099q1", "2099q4", dt.date(2024, 5, 20)).count() == 0
    assert ar.quarter_calendar(spark, lst, "2024q2", "2023q1", dt.date(2024, 5, 20)).count() == 0


def archive(**members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(f"{name}.txt", text)
    return buf.getvalue()


# Archive contents made up for the tests; the columns of the two quarters differ in order.
SUB = "adsh\tcik\tname\tform\tperiod\tfiled\tprevrpt\nA-1\t10\tOak Ltd\t10-K\t20231231\t20240220\t0\n"
NUM = "adsh\ttag\tddate\tqtrs\tuom\tvalue\tfootnote\n"
FACTS = "A-1\tAssets\t20231231\t0\tUSD\t5\t\nA-1\tAssets\t20231231\t0\tUSD\t5\t\nA-1\tGoodwill\t20231231\t0\tUSD\tn/a\n"
SUB_2 = "filed\tform\tname\tcik\tadsh\tperiod\n20240520\t10-Q\tElm\t11\tB-1\t20240331\n"
NUM_2 = "value\tuom\tadsh\tqtrs\tddate\ttag\r\n7\tUSD\tB-1\t1\t20240331\tRevenues\textra\r\n\r\n8\tUSD\tB-1\r\n"


def landed(spark, **files):
    return spark.createDataFrame([(f"{ROOT}/{n[:1] + n[1:].replace('_', '-')}.zip", bytearray(c)) for n, c in files.items()],
                                 "path string, content binary")


def test_unpack_archives_gives_rows_of_readable_archives(spark):
    good = archive(sub=SUB, num=NUM_2, readme="ignored")
    rows = ar.unpack_archives(landed(spark, **{"2024q1": good, "2024q2": good[: len(good) // 2]})).collect()
    assert sorted((r.member, r.line) for r in rows) == [("num.txt", 1), ("num.txt", 3), ("sub.txt", 1)]
    cells = {r.line: r.cells for r in rows if r.member == "num.txt"}
    assert cells[1] == dict(value="7", uom="USD", adsh="B-1", qtrs="1", ddate="20240331", tag="Revenues")
    assert cells[3] == dict(value="8", uom="USD", adsh="B-1", qtrs=None, ddate=None, tag=None)


def test_load_quarter_archives_skips_bad_ones_and_can_run_again(spark, tmp_path):
    damaged = bytearray(archive(sub=SUB, num=NUM + FACTS * 50, tag="tag\n"))
    damaged[len(damaged) // 2] ^= 255
    files = landed(spark, **{
        "2024q1": archive(sub=SUB, num=NUM + FACTS, tag="tag\n"),
        # The rest of that quarter; it lists the same filing again.
        "2024q1_02": archive(sub=SUB, num=NUM + "A-1\tLiabilities\t20231231\t0\tUSD\t2\t\n", tag="tag\n"),
        "2024q2": archive(sub=SUB_2, num=NUM_2, tag="tag\n"),
        "2023q4": archive(sub=SUB, num=NUM + FACTS), "2023q3": damaged, "_download": archive(sub=SUB, num=NUM, tag="tag\n"),
    })
    want = [("2024q1", "A-1", "Assets", 5.0), ("2024q1", "A-1", "Assets", 5.0), ("2024q1", "A-1", "Goodwill", None),
            ("2024q1", "A-1", "Liabilities", 2.0), ("2024q2", "B-1", "Revenues", 7.0)]
    for _ in range(2):
        report = sj.load_quarter_archives(spark, files, str(tmp_path))
        stored = read_fundamentals(spark, str(tmp_path))
        assert sorted((r.quarter, r.adsh, r.tag, r.value) for r in stored.collect()) == want
    assert {r.path.rsplit("/", 1)[-1][:-4]: r.status for r in report.collect()} == {
        "2024q1": "written", "2024q1-02": "written", "2024q2": "written", "2023q4": "incomplete", "2023q3": "failed",
        "_download": "incomplete"}
    filing = stored.where("adsh = 'B-1'").first()
    assert (filing.cik, filing["name"], filing.form, filing.filed_date, filing.fact_date) == (
        11, "Elm", "10-Q", dt.date(2024, 5, 20), dt.date(2024, 3, 31))


def test_a_load_without_any_usable_archive_stores_no_rows(spark, tmp_path):
    sj.load_quarter_archives(spark, landed(spark, **{"2024q1": b"no archive"}), str(tmp_path))
    assert read_fundamentals(spark, str(tmp_path)).count() == 0


def test_folders_load_like_archives_and_only_once(spark, tmp_path):
    landing, store = tmp_path / "landing", str(tmp_path / "store")

    def folder(name, **members):
        (landing / name).mkdir(parents=True)
        for member, text in members.items():
            (landing / name / f"{member}.txt").write_text(text, encoding="utf-8", newline="")

    folder("2024q1", sub="\ufeff" + SUB, num=NUM + FACTS, tag="tag\n", readme="x")
    folder("2024q1-02", sub=SUB, num=NUM + "A-1\tLiabilities\t20231231\t0\tUSD\t2\t\n", tag="tag\n")
    folder("2023q4", sub=SUB, num=NUM + FACTS)
    folder("2023q3", sub=SUB, num=NUM, tag="tag\n")  # no facts
    folder("other", sub=SUB, num=NUM + FACTS, tag="tag\n")
    run = lambda: {r.folder.rsplit("/", 1)[-1]: r.status for r in sj.load_quarter_folders(spark, str(landing), store).collect()}
    rows = lambda: sorted((r.quarter, r.adsh, r.tag, r.value) for r in read_fundamentals(spark, store).collect())
    assert run() == {"2024q1": "written", "2024q1-02": "written", "2023q4": "incomplete", "2023q3": "failed", "other": "incomplete"}
    first = [("2024q1", "A-1", "Assets", 5.0), ("2024q1", "A-1", "Assets", 5.0), ("2024q1", "A-1", "Goodwill", None), ("2024q1", "A-1", "Liabilities", 2.0)]
    assert rows() == first
    folder("2024q2", sub=SUB_2, num=NUM_2, tag="tag\n")
    assert run() == {"2024q1": "skipped", "2024q1-02": "skipped", "2023q4": "incomplete", "2023q3": "failed", "other": "incomplete", "2024q2": "written"}
    assert rows() == [*first, ("2024q2", "B-1", "Revenues", 7.0)]


def test_drift_counts_what_a_load_loses(spark):
    from pitlake.schemas import NUMERIC_FACT_SCHEMA, SUBMISSION_SCHEMA

    files = landed(spark, **{"2024q1": archive(sub=SUB, num=NUM + FACTS), "2024q2": archive(sub=SUB_2, num=NUM_2, tag="tag\n"),
                             "_download": archive(sub=SUB), "2024q3": b"broken"})
    declared = {"sub.txt": SUBMISSION_SCHEMA, "num.txt": NUMERIC_FACT_SCHEMA, "tag.txt": SUBMISSION_SCHEMA[:0]}
    got = {(r.archive[-10:-4], r.member): r for r in ar.archive_drift(files, declared).collect()}
    assert set(got) == {("2024q1", "sub.txt"), ("2024q1", "num.txt"), ("2024q2", "sub.txt"), ("2024q2", "num.txt"), ("2024q2", "tag.txt")}
    told = {k: (r.missing, r.layout_changed, r.lines, r.short_lines, r.long_lines, r.bad_cells) for k, r in got.items()}
    assert told["2024q1", "num.txt"] == (["source_quarter"], False, 3, 1, 0, 1)
    assert told["2024q2", "num.txt"] == (["source_quarter"], True, 2, 1, 1, 0)
    assert told["2024q2", "sub.txt"] == (["prevrpt", "source_quarter"], True, 1, 0, 0, 0)
    assert told["2024q2", "tag.txt"] == ([], False, 0, 0, 0, 0) and got["2024q2", "tag.txt"].header == ["tag"]
