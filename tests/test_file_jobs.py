"""File-to-file jobs on small files written by the test."""

import os

from cobasket.plans import file_jobs


def write(path, lines):
    with open(path, "w") as f:
        f.write("".join(l + "\n" for l in lines))


def test_extract_then_mine_files(spark, out_dir):
    reviews = os.path.join(out_dir, "reviews.json")
    businesses = os.path.join(out_dir, "businesses.json")
    write(businesses, ['{"business_id": "b1", "state": "NV", "name": "ignored"}',
                       '{"business_id": "b2", "state": "AZ"}', '{"business_id": "b3", "state": "nv"}',
                       '{"business_id": "b4", "state": "NV"}'])
    write(reviews, ['{"user_id": "u1", "business_id": "b1", "stars": 4}',
                    '{"user_id": "u1", "business_id": "b1", "stars": 2}',
                    '{"user_id": "u2", "business_id": "b2"}', '{"user_id": "u2", "business_id": "b3"}',
                    '{"user_id": "u3", "business_id": "b9"}'])
    pairs = file_jobs.extract(spark, reviews, businesses, os.path.join(out_dir, "pairs"))
    assert sorted(tuple(r) for r in pairs.collect()) == [("u1", "b1"), ("u1", "b1")]

    csv = os.path.join(out_dir, "ub.csv")
    rows = {"1": ["10", "2", "9"], "2": ["10", "2", "9"], "3": ["10", "2", "10"],
            "4": ["10", "2", "7", "9"], "5": ["7"], "6": ["2", "7"], "8": ["10", "9"], "10": ["5", "7"]}
    write(csv, ["user_id,business_id"] + [f"{u},{b}" for u, bs in rows.items() for b in bs]
          + ["user_id,business_id"])
    report = os.path.join(out_dir, "report")
    got = file_jobs.mine(spark, 1, 3, csv, report, header="user_id,business_id")
    assert {tuple(r["items"]): r["support"] for r in got.collect()}[("10", "2", "9")] == 3
    text = "".join(open(os.path.join(report, f)).read() for f in sorted(os.listdir(report))
                   if f.startswith("part-"))
    assert text.startswith("Candidates:\n('10'),('2'),('7'),('9')\n\n")
    assert "Frequent Itemsets:\n('10'),('2'),('7'),('9')\n\n('10', '2'),('10', '9'),('2', '9')\n\n" in text
