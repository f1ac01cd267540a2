"""Readers, writers and exports: round trips on small files the tests write themselves."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from tabwise.plans import bank, files, trees
from tabwise.sources.logs import read_page_list, read_page_logs
from tabwise.sources.schemas import BANK_CONTACTS
from tabwise.sources.tables import BANK_CATEGORICAL, read_table


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="tabwise-files-")


def test_export_refuses_existing_path(spark, small_dir):
    path = os.path.join(_scratch(), "out")
    table = read_table(spark, small_dir, "bank_contacts").limit(5)
    files.export_birth_dates(table, path)
    with pytest.raises(Exception):
        files.export_birth_dates(table, path)


def test_species_export_replaces_its_own_folder(spark, small_dir, odd_dir):
    from tabwise.runtime import fresh_folder

    folder = fresh_folder(spark, "species_test")
    files.export_species_counts(spark, odd_dir, folder)
    got = files.export_species_counts(spark, small_dir, folder)
    assert sorted(got.collect()) == sorted(trees.count_by_species(spark, small_dir).collect())


def test_species_export_refuses_foreign_folder(spark, small_dir):
    folder = _scratch()
    with open(os.path.join(folder, "keep.txt"), "w") as fh:
        fh.write("not written by the export")
    with pytest.raises(Exception):
        files.export_species_counts(spark, small_dir, folder)
    assert os.path.exists(os.path.join(folder, "keep.txt"))


def test_feature_table_layout(spark, small_dir):
    table = files.bank_feature_table(spark, small_dir)
    index = {(r.column_name, r.value): r.category_index
             for r in bank.bank_category_index_map(spark, small_dir).collect()}
    sizes = {}
    for (col, _), i in index.items():
        sizes[col] = max(sizes.get(col, 0), i + 1)
    imputed = {r.contact_id: r for r in bank.bank_unknown_imputed(spark, small_dir).collect()}
    scaled = {}
    for r in bank.bank_numeric_scaled(spark, small_dir).collect():
        scaled.setdefault(r.contact_id, []).append(r.scaled)
    rows = table.collect()
    assert len(rows) == len(imputed)
    width = sum(sizes[c] - 1 for c in BANK_CATEGORICAL) + 9
    for r in rows:
        assert len(r.features) == width
        expected = []
        for c in BANK_CATEGORICAL:
            block = [0.0] * (sizes[c] - 1)
            i = index[(c, imputed[r.contact_id][c])]
            if i < sizes[c] - 1:
                block[i] = 1.0
            expected += block
        expected += scaled[r.contact_id]
        assert r.features == pytest.approx(expected, abs=1e-9)
        age = imputed[r.contact_id].age
        assert r.age_label == (None if age is None else float(age))


def test_log_reader_keeps_odd_lines(spark):
    folder = _scratch()
    # Log lines made up for the test: a '-' title, a quoted title, a bad count, a short line.
    lines = ['en - 3 100', 'en "Quoted_title 2 50', 'de Seite x 10', 'fr Page', 'en - 3 100']
    with open(os.path.join(folder, "pagecounts-20260601-130000"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = read_page_logs(spark, f"{folder}/pagecounts-*").collect()
    hour = dt.datetime(2026, 6, 1, 13, 0)
    assert sorted(rows, key=str) == sorted([
        ("en", "-", 3, 100, hour), ("en", "-", 3, 100, hour), ("en", '"Quoted_title', 2, 50, hour),
        ("de", "Seite", None, 10, hour), ("fr", "Page", None, None, hour)], key=str)


def test_page_list_reader_keeps_spaces_and_quotes(spark):
    folder = _scratch()
    # Page-list lines made up for the test.
    text = 'sv.m\tSvenska \tWenulor zangil\t"Wenulor_zangil\nja\t日本語\t大陸杯\t大陸杯\n'
    with open(os.path.join(folder, "pages.tsv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = read_page_list(spark, folder).collect()
    assert [tuple(r) for r in rows] == [("sv.m", "Svenska ", "Wenulor zangil", '"Wenulor_zangil'),
                                         ("ja", "日本語", "大陸杯", "大陸杯")]


def test_passenger_reader_handles_crlf_and_quotes(spark):
    folder = _scratch()
    # Passenger rows made up for the test: quoted names with commas, doubled quotes and padding.
    text = ('PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\r\n'
            '1,3,"Doe, Mr. John ""Jack"" ",male,22.5,1,0,A/5 21171,7.25,,S\r\n'
            '2,1," Roe, Mrs. Ann",female,,0,0,PC 17599,71.2833,C85,""\r\n')
    with open(os.path.join(folder, "p.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    rows = files.load_passengers(spark, folder).orderBy("PassengerId").collect()
    assert rows[0].Name == 'Doe, Mr. John "Jack" '
    assert rows[1].Name == " Roe, Mrs. Ann"
    assert rows[0].Age == 22.5 and rows[1].Age is None
    assert rows[0].Cabin is None and rows[1].Embarked in ("", None)
    assert dict(files.load_passengers(spark, folder).dtypes)["PassengerId"] == "bigint"


@pytest.mark.parametrize("infer", [True, False])
def test_bank_extract_with_and_without_inference(spark, infer):
    folder = _scratch()
    # Client lines made up for the test: dotted indicator names, padded text, empty fields.
    header = ("contact_id;age;job;marital;education;default;housing;loan;contact;month;day_of_week;"
              "duration;campaign;pdays;previous;poutcome;emp.var.rate;cons.price.idx;cons.conf.idx;"
              "euribor3m;nr.employed;y")
    lines = [header,
             "5000000001;41;technician ;married;basic.9y;no;yes;no;cellular;may;mon;"
             "261;1;999;0;nonexistent;1.1;93.994;-36.4;4.857;5191.0;no",
             "5000000002;;;single;unknown;unknown;;no;telephone;jun;fri;;2;3;1;success;-1.8;92.893;-46.2;1.299;5099.1;yes"]
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    df = files.load_bank_extract(spark, folder, infer=infer)
    assert df.dtypes == [(f.name, f.dataType.simpleString()) for f in BANK_CONTACTS.fields]
    rows = {r.contact_id: r for r in df.collect()}
    assert rows[5000000001].job == "technician " and rows[5000000001].emp_var_rate == 1.1
    assert rows[5000000002].age is None and rows[5000000002].job is None
    assert rows[5000000002].duration is None and rows[5000000002].y == "yes"


def test_text_of_digits_keeps_leading_zeros(spark, tmp_path):
    from tabwise.plans.files import load_passengers

    (tmp_path / "made-up.csv").write_text("PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\n"
                                          "1,3,Surname,male,20,0,0,00123,7.5,,S\n")
    assert load_passengers(spark, str(tmp_path)).first()["Ticket"] == "00123"


def test_hour_comes_from_the_last_date_of_a_path(spark, tmp_path):
    from tabwise.sources.logs import read_page_logs

    folder = tmp_path / "20270101-000000"
    folder.mkdir()
    (folder / "pagecounts-20260601-050000").write_text("en Some_page 3 40\n")
    assert str(read_page_logs(spark, str(folder)).first()["hour"]) == "2026-06-01 05:00:00"


def test_modes_of_an_empty_table(spark):
    from tabwise.operators.stats import column_modes

    rows = column_modes(spark.createDataFrame([], "a string, b string"), ["a", "b"]).collect()
    assert sorted(tuple(r) for r in rows) == [("a", None, 0), ("b", None, 0)]
