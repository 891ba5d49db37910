"""Small hand-written workbooks for reader tests (made up for the tests)."""

from __future__ import annotations

import io
import zipfile

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RNS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PNS = "http://schemas.openxmlformats.org/package/2006/relationships"
WS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"


def workbook(
    sheets: list[tuple[str, str, str]], shared: list[str], styles: str | None = None, date1904: bool = False
) -> bytes:
    """Build a workbook from (sheet name, part file name, sheetData XML)
    tuples in workbook order, a shared-string list (each entry raw ``<si>``
    content) and optional ``cellXfs`` XML."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        zf.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _, _) in enumerate(sheets))
        props = '<workbookPr date1904="1"/>' if date1904 else ""
        zf.writestr(
            "xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="{RNS}">{props}<sheets>{entries}</sheets></workbook>'
        )
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="{WS}" Target="worksheets/{part}"/>' for i, (_, part, _) in enumerate(sheets)
        )
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PNS}">{rels}</Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS}">' + "".join(f"<si>{s}</si>" for s in shared) + "</sst>")
        if styles is not None:
            zf.writestr("xl/styles.xml", f'<styleSheet xmlns="{NS}">{styles}</styleSheet>')
        for _, part, data in sheets:
            zf.writestr(f"xl/worksheets/{part}", f'<worksheet xmlns="{NS}"><sheetData>{data}</sheetData></worksheet>')
    return out.getvalue()


def awkward_workbook() -> bytes:
    """Two sheets, the first stored as sheet2.xml; shared, inline and rich
    strings; skipped cells; a date-styled number; a boolean; a cached
    formula; an error; a mixed column; blank and repeated headers."""
    shared = [
        "<t>Bloque</t>",
        "<t>Año</t>",
        "<r><t>Emp</t></r><r><t>resa</t></r>",
        "<t>Bloque</t>",
        "<t>B-1</t>",
        "<t xml:space=\"preserve\">  Pémex  </t>",
        "<t>N/A</t>",
        "<t>Notas largas</t>",
    ]
    first = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
        '<c r="E1" t="s"><v>3</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>4</v></c><c r="B2" s="1"><v>44562</v></c><c r="C2" t="s"><v>5</v></c>'
        '<c r="D2"><v>7.5</v></c><c r="E2" t="b"><v>1</v></c></row>'
        '<row r="4"><c r="A4" t="inlineStr"><is><t>B-2</t></is></c><c r="B4"><f>1+1</f><v>2</v></c>'
        '<c r="C4" t="s"><v>6</v></c><c r="D4" t="e"><v>#DIV/0!</v></c><c r="E4" t="b"><v>0</v></c></row>'
    )
    second = '<row r="1"><c r="A1" t="s"><v>7</v></c></row>'
    styles = '<numFmts><numFmt numFmtId="165" formatCode="0.00"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="165"/></cellXfs>'
    return workbook([("Datos", "sheet2.xml", first), ("Notas", "sheet1.xml", second)], shared, styles)


def simple_workbook(header: list[str], rows: list[list[str | float | None]]) -> bytes:
    """One sheet with inline-string headers and text or number cells."""

    def col(i: int) -> str:
        return chr(65 + i)

    xml = '<row r="1">' + "".join(
        f'<c r="{col(i)}1" t="inlineStr"><is><t xml:space="preserve">{h}</t></is></c>' for i, h in enumerate(header)
    ) + "</row>"
    for r, values in enumerate(rows, start=2):
        cells = []
        for i, v in enumerate(values):
            if v is None:
                continue
            if isinstance(v, str):
                cells.append(f'<c r="{col(i)}{r}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>')
            else:
                cells.append(f'<c r="{col(i)}{r}"><v>{v}</v></c>')
        xml += f'<row r="{r}">{"".join(cells)}</row>'
    return workbook([("Hoja1", "sheet1.xml", xml)], [])


def dated_workbook(date1904: bool) -> bytes:
    """A header and one date-styled cell showing 2022-01-01 in either date
    system."""
    serial = 44562 - 1462 if date1904 else 44562
    data = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>Fecha</t></is></c></row>'
        f'<row r="2"><c r="A2" s="1"><v>{serial}</v></c></row>'
    )
    styles = '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'
    return workbook([("Hoja1", "sheet1.xml", data)], [], styles, date1904)
