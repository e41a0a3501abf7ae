"""Workbook uploads: a hand-built .xlsx read back into upload rows."""

import zipfile

from switchyard.sources.workbook_uploads import read_workbook_uploads

M = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def make_xlsx(path):
    # made-up sheet: shared, inline and rich text, a number, a date-styled serial, a formula
    # result, a boolean, a blank-header column and a blank row
    shared = ["Agent Name", "Direction", "Start Date", "Duration", "Jo Smith", "Inbound", "Outbound"]
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared) + "<si><r><t>Al </t></r><r><t>Two</t></r></si>"
    sheet = f"""<worksheet {M}><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>
<c r="D1" t="s"><v>3</v></c><c r="F1" t="inlineStr"><is><t>Flag</t></is></c></row>
<row r="2"><c r="A2" t="s"><v>4</v></c><c r="B2" t="s"><v>5</v></c><c r="C2" s="1"><v>46096</v></c>
<c r="D2"><v>45</v></c><c r="E2"><v>99</v></c><c r="F2" t="b"><v>1</v></c></row>
<row r="3"><c r="E3"><v>7</v></c></row>
<row r="4"><c r="A4" t="s"><v>7</v></c><c r="B4" t="s"><v>6</v></c><c r="C4" t="str"><f>TEXT(1)</f><v>2026-03-05</v></c>
<c r="D4"><v>12.5</v></c></row>
</sheetData></worksheet>"""
    styles = f"""<styleSheet {M}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>"""
    book = f"""<workbook {M} {R}><sheets><sheet name="Calls" sheetId="1" r:id="rId1"/></sheets></workbook>"""
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", f"<sst {M}>{sst}</sst>")
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/worksheets/sheet1.xml", sheet)


def test_workbook_rows(spark, tmp_path):
    make_xlsx(tmp_path / "2026-03-05_calls.xlsx")
    (tmp_path / "old.xls").write_bytes(b"not a workbook")
    files, rows = read_workbook_uploads(spark, str(tmp_path))
    f = files.collect()
    assert len(f) == 1 and f[0]["file_name"] == "2026-03-05_calls.xlsx"
    assert f[0]["header"] == ["Agent Name", "Direction", "Start Date", "Duration", "Flag"]
    got = sorted((r["row_number"], list(r["cells"])) for r in rows.collect())
    assert got == [(2, ["Jo Smith", "Inbound", "2026-03-15", "45", "true"]),
                   (3, ["Al Two", "Outbound", "2026-03-05", "12.5", ""])]
