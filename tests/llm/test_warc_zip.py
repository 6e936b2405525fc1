import base64
import hashlib
import io
import zipfile

import pytest

from reelcast.llm import jobs, warc_zip

PAGES = [("urn:a", "http://x.example/é", "<p>é \r\n\r\n text</p>", None), ("urn:b", None, None, None),
         ("urn:c", "http://x.example/\n2", "<p>é \r\n\r\n text</p>", "urn:a"), ("urn:d", "", "x" * 300_000, None)]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark, tmp_path):
    records = spark.createDataFrame(PAGES * 1, "record_id string, url string, payload string, refers_to string").repartition(3)
    packages = warc_zip.write_packages(records, str(tmp_path), package_bytes=100)
    packages.write.parquet(f"{tmp_path}/made")
    packages = spark.read.parquet(f"{tmp_path}/made")
    found = {r["record_id"]: r for r in warc_zip.read_packages(packages).collect()}
    assert set(found) == {"urn:a", "urn:b", "urn:c", "urn:d"}
    for record_id, _, payload, refers_to in PAGES:
        r = found[record_id]
        assert (r["record_type"], r["refers_to"]) == ("revisit" if refers_to else "response", refers_to)
        assert (r["payload_bytes"], r["payload_digest"]) == (len((payload or "").encode()), digest(payload))
        assert r["payload"] == (None if refers_to else (payload or "").encode())
    assert warc_zip.read_packages(packages.where("false")).count() == 0
    for row in packages.collect():
        assert zipfile.ZipFile(row["path"]).testzip() is None


def package(index=True, comment=b"", before=b""):
    records = [warc_zip.format_record(r, u, (p or "").encode(), f) for r, u, p, f in PAGES]
    out = io.BytesIO()
    out.write(before)
    with zipfile.ZipFile(out, "w") as made:
        made.comment = comment
        made.writestr("pages/deflated.txt", "y" * 900, zipfile.ZIP_DEFLATED)
        made.writestr("archive/data.warc.gz", b"".join(records))
        if index:
            lines, offset = [], 0
            for record in records:
                lines.append(f'x 1 {{"offset": "{offset}", "length": "{len(record)}", "filename": "archive/data.warc.gz"}}\n')
                offset += len(record)
            made.writestr("indexes/index.cdx", "".join(lines))
    return out


@pytest.mark.parametrize("index", [True, False])
@pytest.mark.parametrize("wide", [True, False])
def test_records_are_found_in_both_directory_forms(index, wide, monkeypatch):
    if wide:  # makes Python write 64-bit sizes, offsets and directory
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = package(index, comment=b"a comment")
    assert (warc_zip._LOCATOR64 in file.getvalue()) == wide
    assert [(m.name, m.stored) for m in warc_zip.members(file)][:2] == [
        ("pages/deflated.txt", False), ("archive/data.warc.gz", True)]
    places = list(warc_zip.record_places(file))
    data = file.getvalue()
    assert [warc_zip.parse_record(data[a:a + n])["record_id"] for a, n in places] == ["urn:a", "urn:b", "urn:c", "urn:d"]


def test_damaged_packages_are_refused():
    data = package().getvalue()
    for broken in (b"", b"no package", data[:-30]):
        with pytest.raises(ValueError):
            list(warc_zip.record_places(io.BytesIO(broken)))


def test_all_pages_are_archived_once(spark, tmp_path, small_folder):
    pages = spark.read.parquet(f"{small_folder}/pages.parquet")
    low, first = pages.orderBy("page_id").limit(1).first(), pages.count()
    copies = [(10_000_000 + i, "u", low["html"]) for i in range(3)] + [(20_000_000 + i, None, None) for i in range(2)]
    pages = pages.select("page_id", "url", "html").union(spark.createDataFrame(copies, "page_id long, url string, html string"))
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    html = {r["page_id"]: (r["html"] or "").encode() for r in pages.collect()}
    found = jobs.archived_pages(spark, str(tmp_path)).collect()
    assert len(found) == len(html) == first + 5
    smallest = {}
    for page in sorted(html):
        smallest.setdefault(html[page], page)
    for r in found:
        own, head = html[r["page_id"]], smallest[html[r["page_id"]]]
        assert r["payload_bytes"] == len(own)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(own).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("response", None) if head == r["page_id"] else ("revisit", head))


def test_no_pages(spark, tmp_path):
    nothing = spark.createDataFrame([], "page_id long, url string, html string")
    nothing.write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.archived_pages(spark, str(tmp_path)).count() == 0
