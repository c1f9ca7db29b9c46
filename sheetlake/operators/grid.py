"""Report sheets as grids: select the report sheet, slice sections, unpivot periods.

A report sheet has preamble rows, one header row holding the four period labels (cells
2, 5, 8 and 11), and sections. Each section is a title row (category in cell 1) followed
by body rows: institution name in cell 1 and one (balance, share, rank) triple per period
in cells 2-4, 5-7, 8-10 and 11-13. Layouts are configuration rows giving, per section,
the title row and the number of body rows.

Plan shape. The workbook notices join the sheet rows on ``file_id`` (one exchange, or a
broadcast chosen by AQE when the notices are small). Layout roles, a small configuration
table, are broadcast and joined on ``(layout, row_no)``, which turns the range predicate
"title_row < row_no <= title_row + body_rows" into an equi-join. Per-workbook facts
(period labels, section titles, sheet width, presence of the last title row) come from
one window partitioned by ``(file_id, sheet_name)`` -- one report sheet per workbook --
which reuses a sort-merge join's partitioning on the same keys. A workbook's
report sheet is bounded by the spreadsheet format (at most 65,536 rows), so no window
partition can grow with the data. Periods are expanded with ``inline`` on each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.functions.labels import name_key, name_key_sql
from sheetlake.functions.measures import empty_to_null

PERIODS = (1, 2, 3, 4)
MIN_WIDTH = 14            # cells 0-13 must exist for the four measure triples
NAME_CELL = 1             # institution name on body rows, category on title rows

EXTRACT_COLUMNS = ("file_id", "banco", "cartera", "participacion", "ranking", "periodo",
                   "tipo_entidad", "row_no", "period_no", "section_no", "product")


def label_cell(k: int) -> int:
    """Cell holding period k's label on the header row (and its balance on body rows)."""
    return 3 * k - 1


def cell(i: int) -> F.Column:
    """Cell ``i`` of the row as text; '' or a missing cell gives NULL."""
    return empty_to_null(F.get(F.col("cells"), i))


def workbook_notices(report_files: DataFrame) -> DataFrame:
    """One row per delivered workbook: product, report sheet name and layout.

    Repeated notices of a file agree, so they collapse to one row per ``file_id``.
    """
    return (report_files.where(F.col("format") == "xls")
            .groupBy("file_id")
            .agg(F.max("product").alias("product"),
                 F.max("sheet_name").alias("report_sheet"),
                 F.max("layout").alias("layout")))


def layout_info(report_layouts: DataFrame) -> DataFrame:
    """Per layout: preamble size, header row and the title row of its last section."""
    return (report_layouts.groupBy("layout")
            .agg(F.max("skip_rows").alias("skip_rows"),
                 F.max("header_row").alias("header_row"),
                 F.max("title_row").alias("last_title_row")))


def layout_roles(report_layouts: DataFrame) -> DataFrame:
    """Every title and body row of every layout: (layout, row_no, section_no, role)."""
    sections = report_layouts.select("layout", "section_no", "title_row", "body_rows").distinct()
    body = sections.select(
        "layout", "section_no",
        F.explode(F.when(F.col("body_rows") > 0,
                         F.sequence(F.col("title_row") + 1,
                                    F.col("title_row") + F.col("body_rows"))))
        .alias("row_no"),
        F.lit("body").alias("role"))
    titles = sections.select("layout", "section_no", F.col("title_row").alias("row_no"),
                             F.lit("title").alias("role"))
    return body.unionByName(titles)


def report_sheet_rows(sheet_rows: DataFrame, report_files: DataFrame) -> DataFrame:
    """Rows of each workbook's report sheet, with the workbook's product and layout.

    Rows of other sheets are dropped; repeated notices do not repeat rows. The join is on
    ``file_id`` alone, so the output stays hash-partitioned by workbook for later windows.
    """
    notices = workbook_notices(report_files)
    return (sheet_rows.join(notices, "file_id")
            .where(F.col("sheet_name") == F.col("report_sheet"))
            .select("file_id", "sheet_name", "row_no", "cells", "product", "layout"))


def missing_report_sheets(sheet_rows: DataFrame, report_files: DataFrame) -> DataFrame:
    """Workbooks with no rows under their report sheet name: (file_id, report_sheet)."""
    notices = workbook_notices(report_files)
    present = sheet_rows.select("file_id", F.col("sheet_name").alias("report_sheet")).distinct()
    return notices.join(present, ["file_id", "report_sheet"], "left_anti").select(
        "file_id", "report_sheet")


def with_layout(report_rows: DataFrame, report_layouts: DataFrame) -> DataFrame:
    """Attach each row's layout parameters and role; rows of unknown layouts drop out.

    Spark broadcasts the layout tables while they are below its broadcast threshold.
    """
    info, roles = layout_info(report_layouts), layout_roles(report_layouts)
    return (report_rows.join(info, "layout")
            .join(roles, ["layout", "row_no"], "left"))


def skip_preamble(report_rows: DataFrame, report_layouts: DataFrame) -> DataFrame:
    """Drop each sheet's preamble rows and renumber from zero, per workbook."""
    info = layout_info(report_layouts)
    return (report_rows.join(info, "layout")
            .where(F.col("row_no") >= F.col("skip_rows"))
            .select("file_id", (F.col("row_no") - F.col("skip_rows")).alias("grid_row"), "cells"))


def slice_sections(annotated: DataFrame) -> DataFrame:
    """Body rows of every section, tagged with the section number; blank rows kept."""
    return (annotated.where(F.col("role") == "body")
            .select("file_id", "row_no", "section_no", "cells"))


def period_labels(annotated: DataFrame) -> DataFrame:
    """The four period labels of each sheet's header row, as text exactly."""
    header = annotated.where(F.col("row_no") == F.col("header_row")).select("file_id", "cells")
    return header.select(
        "file_id",
        F.inline(F.array(*[F.struct(F.lit(k).alias("period_no"),
                                    cell(label_cell(k)).alias("periodo")) for k in PERIODS])))


def section_titles(annotated: DataFrame) -> DataFrame:
    """Each section's category from its title row; '' gives NULL."""
    return (annotated.where(F.col("role") == "title")
            .select("file_id", "section_no", cell(NAME_CELL).alias("tipo_entidad")))


def _period_structs(with_label: bool) -> F.Column:
    fields = []
    for k in PERIODS:
        parts = [F.lit(k).alias("period_no"),
                 cell(3 * k - 1).alias("cartera"),
                 cell(3 * k).alias("participacion"),
                 cell(3 * k + 1).alias("ranking")]
        if with_label:
            parts.append(empty_to_null(F.get(F.col("labels"), label_cell(k))).alias("periodo"))
        fields.append(F.struct(*parts))
    return F.array(*fields)


def unpivot_periods(annotated: DataFrame) -> DataFrame:
    """Each body row's four measure triples as four rows of text; blank rows give NULLs."""
    body = annotated.where(F.col("role") == "body")
    return body.select("file_id", "row_no", F.inline(_period_structs(False)),
                       cell(NAME_CELL).alias("banco")).select(
        "file_id", "row_no", "period_no", "banco", "cartera", "participacion", "ranking")


def readable_body_rows(annotated: DataFrame) -> DataFrame:
    """Body rows of readable sheets, each with its sheet's labels and its section's title.

    A sheet is readable when its widest row has at least 14 cells and a row exists at the
    last section's title row. One window over the workbook computes all sheet-level facts.
    Catalyst folds the sheet-name equality into the join keys, so the window is keyed by
    (file_id, sheet_name) -- one sheet per workbook -- to reuse a sort-merge join's
    hash partitioning without a second exchange.
    """
    w = Window.partitionBy("file_id", "sheet_name")
    is_title = F.col("role") == "title"
    enriched = annotated.withColumns({
        "width": F.max(F.size("cells")).over(w),
        "has_last_title": F.max(F.col("row_no") == F.col("last_title_row")).over(w),
        "labels": F.first(F.when(F.col("row_no") == F.col("header_row"), F.col("cells")),
                          ignorenulls=True).over(w),
        "titles": F.map_from_entries(F.collect_list(
            F.when(is_title, F.struct(F.col("section_no"), cell(NAME_CELL)))).over(w)),
    })
    return enriched.where((F.col("role") == "body") & (F.col("width") >= MIN_WIDTH)
                          & F.col("has_last_title"))


def extract_sections(annotated: DataFrame) -> DataFrame:
    """Long records: one per body row and period of every readable report sheet."""
    body = readable_body_rows(annotated)
    return body.select(
        "file_id", "row_no", "section_no", "product",
        cell(NAME_CELL).alias("banco"),
        F.element_at(F.col("titles"), F.col("section_no")).alias("tipo_entidad"),
        F.inline(_period_structs(True)),
    ).select(*EXTRACT_COLUMNS)


def report_order(records: DataFrame) -> DataFrame:
    """0-based position of each record in report order (section, period, sheet row), per workbook."""
    w = Window.partitionBy("file_id").orderBy("section_no", "period_no", "row_no")
    return records.select("file_id", (F.row_number().over(w) - 1).cast("int").alias("ordinal"),
                          "row_no", "period_no")


def sheet_problems(sheet_rows: DataFrame, report_files: DataFrame,
                   report_layouts: DataFrame) -> DataFrame:
    """Workbooks that cannot be read with their layout: (file_id, problem).

    missing_sheet: no rows under the report sheet name.
    too_narrow:    the widest report-sheet row has fewer than 14 cells.
    too_short:     no row at the last section's title row (also when the layout is unknown).

    All three come from one scan of the sheet rows, joined to the notices.
    """
    rows = sheet_rows.select("file_id", F.col("sheet_name").alias("report_sheet"), "row_no",
                             F.size("cells").alias("cells"), F.lit(True).alias("present"))
    shapes = (workbook_notices(report_files)
              .join(layout_info(report_layouts), "layout", "left")
              .join(rows, ["file_id", "report_sheet"], "left")
              .groupBy("file_id")
              .agg(F.max("present").alias("present"), F.max("cells").alias("width"),
                   F.max(F.col("row_no") == F.col("last_title_row")).alias("has_last_title")))
    return shapes.select("file_id", F.explode(F.array_compact(F.array(
        F.when(F.col("present").isNull(), F.lit("missing_sheet")),
        F.when(F.col("width") < MIN_WIDTH, F.lit("too_narrow")),
        F.when(F.col("present") & ~F.coalesce(F.col("has_last_title"), F.lit(False)), F.lit("too_short")),
    ))).alias("problem"))


def _keyed_texts(rows: DataFrame, column: str) -> DataFrame:
    """The distinct texts of a column with their name key, so that Python sees each once."""
    return rows.select(F.col(column).alias("text")).where("text is not null").distinct().withColumn("key", name_key("text"))


def section_places(report_rows: DataFrame, report_layouts: DataFrame) -> DataFrame:
    """Every section of every report sheet with the row that holds its title: ``found_row``.

    It is the nearest such row to the layout's ``title_row``, the upper one of two equally near,
    or NULL. Titles are compared by name key; sheet rows only meet the few texts that match one.
    """
    rows = report_rows.select("file_id", "layout", "row_no", F.get("cells", F.lit(NAME_CELL)).alias("text"))
    sections = report_layouts.select("layout", "section_no", "section_title", "title_row").distinct()
    titles = sections.withColumn("key", name_key("section_title"))
    wanted = _keyed_texts(rows, "text").join(titles, "key").select("layout", "text", "section_no", "title_row")
    nearest = F.min(F.struct(F.abs(F.col("row_no") - F.col("title_row")), "row_no"))["row_no"]
    found = rows.join(wanted, ["layout", "text"]).groupBy("file_id", "section_no").agg(nearest.alias("found_row"))
    return (rows.select("file_id", "layout").distinct().join(sections, "layout")
            .join(found, ["file_id", "section_no"], "left"))


def shifted_sections(places: DataFrame) -> DataFrame:
    """Sections whose title does not stand where the layout says: (file_id, section_no, title_row, found_row)."""
    return (places.where(~F.col("found_row").eqNullSafe(F.col("title_row")))
            .select("file_id", "section_no", "title_row", "found_row"))


def rescued_records(report_rows: DataFrame, report_layouts: DataFrame) -> DataFrame:
    """Long records of workbooks with shifted sections, read from where the sections really stand.

    A section without its title is taken to be shifted like the nearest one before it that has
    one, else like the nearest after it. Each row belongs to the last section that starts above
    it, however long that is. Starts, rows without any measure and subtotals give no records.
    """
    places = section_places(report_rows, report_layouts)
    before = Window.partitionBy("file_id").orderBy("section_no")
    after = before.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    shift = F.col("found_row") - F.col("title_row")
    starts = places.withColumn("shift", F.coalesce(
        shift, F.last(shift, ignorenulls=True).over(before), F.first(shift, ignorenulls=True).over(after), F.lit(0)))
    books = starts.groupBy("file_id").agg(
        F.collect_list(F.struct((F.col("title_row") + F.col("shift")).alias("start"), "section_no", "section_title")).alias("sections"),
        F.min(F.struct("section_no", "shift"))["shift"].alias("shift"),
        F.bool_or(~F.col("found_row").eqNullSafe(F.col("title_row"))).alias("shifted")).where("shifted")
    sheet = Window.partitionBy("file_id")
    is_header = F.col("row_no") == F.col("header_row") + F.col("shift")
    rows = (report_rows.join(books, "file_id").join(layout_info(report_layouts).select("layout", "header_row"), "layout")
            .withColumns({"width": F.max(F.size("cells")).over(sheet),
                          "labels": F.first(F.when(is_header, F.col("cells")), ignorenulls=True).over(sheet),
                          "section": F.array_max(F.filter("sections", lambda s: s["start"] < F.col("row_no")))})
            .where((F.col("width") >= MIN_WIDTH) & F.col("section").isNotNull()
                   & ~F.exists("sections", lambda s: s["start"] == F.col("row_no"))
                   & F.exists(F.slice("cells", 3, MIN_WIDTH - 2), lambda c: F.trim(c) != "")))
    records = rows.select("file_id", "row_no", "section.section_no", "product", "layout", cell(NAME_CELL).alias("banco"),
                          F.col("section.section_title").alias("tipo_entidad"), F.inline(_period_structs(True)))
    totals = report_layouts.select("layout", name_key(F.concat(F.lit("Total "), "section_title")).alias("key"))
    subtotals = _keyed_texts(records, "banco").join(totals, "key").select("layout", F.col("text").alias("banco"))
    return records.join(subtotals, ["layout", "banco"], "left_anti").select(*EXTRACT_COLUMNS)


def layout_problems(report_layouts: DataFrame) -> DataFrame:
    """Sections that overlap another section of their layout, or start at or before the header.

    Overlap is found without pairing sections: ordered by first row, a section overlaps
    another iff some earlier section ends at or after its first row, or the next section
    starts at or before its last row.
    """
    s = (report_layouts.select("layout", "section_no", "header_row", "title_row", "body_rows")
         .distinct()
         .withColumn("last_row", F.col("title_row") + F.greatest(F.col("body_rows"), F.lit(0))))
    w = Window.partitionBy("layout").orderBy("title_row", "section_no")
    s = s.withColumns({
        "prev_end": F.max("last_row").over(w.rowsBetween(Window.unboundedPreceding, -1)),
        "next_start": F.lead("title_row").over(w),
    })
    overlap = (F.col("prev_end") >= F.col("title_row")) | (F.col("next_start") <= F.col("last_row"))
    return s.select("layout", "section_no", F.explode(F.array_compact(F.array(
        F.when(overlap, F.lit("overlap")),
        F.when(F.col("title_row") <= F.col("header_row"), F.lit("before_header")),
    ))).alias("problem"))


def workbook_profile(sheet_rows: DataFrame, report_files: DataFrame) -> DataFrame:
    """Per delivered workbook: sheet count, report-sheet presence, rows and width."""
    per_sheet = sheet_rows.groupBy("file_id", "sheet_name").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.size("cells")).alias("width"))
    notices = workbook_notices(report_files)
    is_report = F.col("sheet_name") == F.col("report_sheet")
    return (notices.join(per_sheet, "file_id", "left")
            .groupBy("file_id")
            .agg(F.count("sheet_name").alias("sheets"),
                 F.coalesce(F.max(is_report), F.lit(False)).alias("has_report_sheet"),
                 F.coalesce(F.sum(F.when(is_report, F.col("rows"))), F.lit(0)).cast("bigint")
                 .alias("report_rows"),
                 F.max(F.when(is_report, F.col("width"))).cast("int").alias("width")))


def first_last_periods(annotated: DataFrame) -> DataFrame:
    """Readable body rows as one wide row: period 1 and period 4 figures side by side.

    Equivalent to pivoting the long records of a row back, but taken straight from the
    row's cells, so no regrouping shuffle is needed.
    """
    body = readable_body_rows(annotated)
    first, last = PERIODS[0], PERIODS[-1]
    return body.select(
        "file_id", "row_no", "product",
        cell(NAME_CELL).alias("banco"),
        F.element_at(F.col("titles"), F.col("section_no")).alias("tipo_entidad"),
        cell(3 * first - 1).alias("first_cartera"), cell(3 * first + 1).alias("first_ranking"),
        cell(3 * last - 1).alias("last_cartera"), cell(3 * last + 1).alias("last_ranking"))


# Reference SQL (DuckDB; lists are 1-based, so 0-based cell i is cells[i + 1]).
_REPORT_SHEET_CTES = """
notices AS (
  SELECT file_id, max(product) AS product, max(sheet_name) AS report_sheet,
         max(layout) AS layout
  FROM report_files WHERE format = 'xls' GROUP BY file_id),
info AS (
  SELECT layout, max(skip_rows) AS skip_rows, max(header_row) AS header_row,
         max(title_row) AS last_title_row
  FROM report_layouts GROUP BY layout),
sheet AS (
  SELECT s.file_id, s.row_no, s.cells, n.product, n.layout
  FROM sheet_rows s JOIN notices n ON s.file_id = n.file_id AND s.sheet_name = n.report_sheet),
body AS (
  SELECT sh.*, l.section_no FROM sheet sh
  JOIN report_layouts l ON l.layout = sh.layout
   AND sh.row_no BETWEEN l.title_row + 1 AND l.title_row + l.body_rows),
hdr AS (
  SELECT sh.file_id, sh.cells FROM sheet sh JOIN info i USING (layout)
  WHERE sh.row_no = i.header_row),
ttl AS (
  SELECT sh.file_id, l.section_no, nullif(sh.cells[2], '') AS tipo_entidad FROM sheet sh
  JOIN report_layouts l ON l.layout = sh.layout AND sh.row_no = l.title_row),
readable AS (
  SELECT sh.file_id FROM sheet sh JOIN info i USING (layout)
  GROUP BY sh.file_id, i.last_title_row
  HAVING max(len(sh.cells)) >= 14 AND bool_or(sh.row_no = i.last_title_row)),
k AS (SELECT unnest([1, 2, 3, 4]) AS k)
"""

WORKBOOK_SCAN_SQL = f"WITH {_REPORT_SHEET_CTES} SELECT file_id, row_no, cells FROM sheet"

SKIP_PREAMBLE_SQL = f"""WITH {_REPORT_SHEET_CTES}
SELECT sh.file_id, sh.row_no - i.skip_rows AS grid_row, sh.cells
FROM sheet sh JOIN info i USING (layout) WHERE sh.row_no >= i.skip_rows"""

SLICE_SECTIONS_SQL = f"WITH {_REPORT_SHEET_CTES} SELECT file_id, row_no, section_no, cells FROM body"

ATTACH_PERIOD_SQL = f"""WITH {_REPORT_SHEET_CTES}
SELECT h.file_id, k.k AS period_no, nullif(h.cells[3 * k.k], '') AS periodo
FROM hdr h CROSS JOIN k"""

ATTACH_SECTION_TITLE_SQL = f"WITH {_REPORT_SHEET_CTES} SELECT file_id, section_no, tipo_entidad FROM ttl"

UNPIVOT_PERIODS_SQL = f"""WITH {_REPORT_SHEET_CTES}
SELECT b.file_id, b.row_no, k.k AS period_no, nullif(b.cells[2], '') AS banco,
       nullif(b.cells[3 * k.k], '') AS cartera, nullif(b.cells[3 * k.k + 1], '') AS participacion,
       nullif(b.cells[3 * k.k + 2], '') AS ranking
FROM body b CROSS JOIN k"""

EXTRACT_SECTIONS_SQL = f"""WITH {_REPORT_SHEET_CTES}
SELECT b.file_id, nullif(b.cells[2], '') AS banco,
       nullif(b.cells[3 * k.k], '') AS cartera, nullif(b.cells[3 * k.k + 1], '') AS participacion,
       nullif(b.cells[3 * k.k + 2], '') AS ranking, nullif(h.cells[3 * k.k], '') AS periodo,
       t.tipo_entidad, b.row_no, k.k AS period_no, b.section_no, b.product
FROM body b CROSS JOIN k
LEFT JOIN hdr h ON h.file_id = b.file_id
LEFT JOIN ttl t ON t.file_id = b.file_id AND t.section_no = b.section_no
WHERE b.file_id IN (SELECT file_id FROM readable)"""

EXTRACT_DEPOSITS_SQL = f"""SELECT file_id, banco, cartera, participacion, ranking, periodo,
       tipo_entidad, row_no, period_no FROM ({EXTRACT_SECTIONS_SQL}) WHERE product = 'depositos'"""

EXTRACT_LOANS_SQL = f"""SELECT file_id, banco, cartera, participacion, ranking, periodo,
       tipo_entidad, row_no, period_no FROM ({EXTRACT_SECTIONS_SQL}) WHERE product = 'colocaciones'"""

REPORT_ORDER_SQL = f"""SELECT file_id,
       (row_number() OVER (PARTITION BY file_id ORDER BY section_no, period_no, row_no) - 1)::INTEGER
         AS ordinal, row_no, period_no
FROM ({EXTRACT_SECTIONS_SQL})"""

SHEET_SHAPE_CHECK_SQL = f"""WITH {_REPORT_SHEET_CTES},
present AS (SELECT DISTINCT file_id, sheet_name FROM sheet_rows),
shape AS (
  SELECT sh.file_id, max(len(sh.cells)) AS width,
         coalesce(bool_or(sh.row_no = i.last_title_row), false) AS has_last
  FROM sheet sh LEFT JOIN info i USING (layout) GROUP BY sh.file_id)
SELECT n.file_id, 'missing_sheet' AS problem FROM notices n
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.file_id = n.file_id AND p.sheet_name = n.report_sheet)
UNION ALL SELECT file_id, 'too_narrow' FROM shape WHERE width < 14
UNION ALL SELECT file_id, 'too_short' FROM shape WHERE NOT has_last"""

LAYOUT_CHECK_SQL = """
WITH s AS (SELECT DISTINCT layout, section_no, header_row, title_row,
                  title_row + greatest(body_rows, 0) AS last_row FROM report_layouts)
SELECT a.layout, a.section_no, 'overlap' AS problem FROM s a
WHERE EXISTS (SELECT 1 FROM s b WHERE b.layout = a.layout AND b.section_no <> a.section_no
              AND b.title_row <= a.last_row AND a.title_row <= b.last_row)
UNION ALL
SELECT layout, section_no, 'before_header' FROM s WHERE title_row <= header_row
"""

WORKBOOK_PROFILE_SQL = """
WITH notices AS (
  SELECT file_id, max(sheet_name) AS report_sheet FROM report_files WHERE format = 'xls'
  GROUP BY file_id),
per_sheet AS (
  SELECT file_id, sheet_name, count(*) AS n, max(len(cells)) AS width FROM sheet_rows
  GROUP BY ALL)
SELECT n.file_id, count(p.sheet_name) AS sheets,
       coalesce(bool_or(p.sheet_name = n.report_sheet), false) AS has_report_sheet,
       coalesce(sum(p.n) FILTER (WHERE p.sheet_name = n.report_sheet), 0)::BIGINT AS report_rows,
       max(p.width) FILTER (WHERE p.sheet_name = n.report_sheet)::INTEGER AS width
FROM notices n LEFT JOIN per_sheet p ON p.file_id = n.file_id
GROUP BY n.file_id
"""

_FIRST_LAST_SQL = f"""
SELECT file_id, row_no, any_value(banco) AS banco, any_value(tipo_entidad) AS tipo_entidad,
       any_value(product) AS product,
       max(cartera) FILTER (WHERE period_no = 1) AS first_cartera,
       max(ranking) FILTER (WHERE period_no = 1) AS first_ranking,
       max(cartera) FILTER (WHERE period_no = 4) AS last_cartera,
       max(ranking) FILTER (WHERE period_no = 4) AS last_ranking
FROM ({EXTRACT_SECTIONS_SQL}) GROUP BY file_id, row_no"""

RANK_MOVERS_SQL = f"""
SELECT file_id, row_no, banco, tipo_entidad, first_rank, last_rank,
       first_rank - last_rank AS places_gained
FROM (SELECT *, TRY_CAST(replace(first_ranking, '- - -', '0') AS DECIMAL(10,2)) AS first_rank,
             TRY_CAST(replace(last_ranking, '- - -', '0') AS DECIMAL(10,2)) AS last_rank
      FROM ({_FIRST_LAST_SQL}))
WHERE banco IS NOT NULL AND first_rank > 0 AND last_rank > 0 AND first_rank <> last_rank"""

BALANCE_GROWTH_SQL = f"""
SELECT file_id, row_no, banco, product, first_monto, last_monto,
       last_monto::DOUBLE / first_monto::DOUBLE - 1 AS growth
FROM (SELECT *, TRY_CAST(replace(first_cartera, '- - -', '0') AS DECIMAL(10,2)) AS first_monto,
             TRY_CAST(replace(last_cartera, '- - -', '0') AS DECIMAL(10,2)) AS last_monto
      FROM ({_FIRST_LAST_SQL}))
WHERE banco IS NOT NULL AND first_monto > 0 AND last_monto IS NOT NULL"""


def report_completeness(report_rows: DataFrame, report_files: DataFrame,
                        report_layouts: DataFrame) -> DataFrame:
    """Per workbook and layout section: expected, present and blank body rows.

    Every noticed workbook with a known layout gets one row per section of that layout,
    so a missing sheet or a report cut short shows as fewer present rows than expected.
    A body row is blank when its name and all twelve measure cells are empty.
    """
    notices = workbook_notices(report_files).select("file_id", "layout")
    sections = (
        report_layouts.select("layout", "section_no", F.col("body_rows").alias("expected_rows"))
        .distinct())
    expected = notices.join(sections, "layout").select("file_id", "section_no", "expected_rows")
    annotated = with_layout(report_rows, report_layouts)
    filled = F.exists(F.slice(F.col("cells"), 2, 13), lambda c: c != F.lit(""))
    body = (annotated.where(F.col("role") == "body")
            .groupBy("file_id", "section_no")
            .agg(F.count(F.lit(1)).alias("present_rows"),
                 F.count_if(~F.coalesce(filled, F.lit(False))).alias("blank_rows")))
    titles = section_titles(annotated)
    return (expected.join(body, ["file_id", "section_no"], "left")
            .join(titles, ["file_id", "section_no"], "left")
            .select("file_id", "section_no", "tipo_entidad",
                    F.col("expected_rows").cast("int").alias("expected_rows"),
                    F.coalesce("present_rows", F.lit(0)).alias("present_rows"),
                    F.coalesce("blank_rows", F.lit(0)).alias("blank_rows")))


REPORT_COMPLETENESS_SQL = f"""WITH {_REPORT_SHEET_CTES},
present AS (
  SELECT file_id, section_no, count(*) AS n,
         count(*) FILTER (WHERE coalesce(len(list_filter(cells[2:14], lambda c: c <> '')), 0) = 0)
           AS blanks
  FROM body GROUP BY ALL)
SELECT n.file_id, l.section_no, t.tipo_entidad, l.body_rows::INTEGER AS expected_rows,
       coalesce(p.n, 0) AS present_rows, coalesce(p.blanks, 0) AS blank_rows
FROM notices n JOIN report_layouts l ON l.layout = n.layout
LEFT JOIN present p ON p.file_id = n.file_id AND p.section_no = l.section_no
LEFT JOIN ttl t ON t.file_id = n.file_id AND t.section_no = l.section_no
"""

SHIFTED_SECTIONS_SQL = f"""
WITH books AS (SELECT DISTINCT file_id, sheet_name, layout FROM report_files WHERE format = 'xls'),
sheets AS (SELECT file_id, layout, row_no, {name_key_sql('cells[2]')} AS name FROM sheet_rows JOIN books USING (file_id, sheet_name)),
sections AS (SELECT DISTINCT layout, section_no, title_row, {name_key_sql('section_title')} AS name FROM report_layouts),
found AS (SELECT file_id, section_no, row_no,
                 row_number() OVER (PARTITION BY file_id, section_no ORDER BY abs(row_no - title_row), row_no) AS place
          FROM sheets JOIN sections USING (layout, name))
SELECT s.file_id, section_no, title_row, row_no AS found_row
FROM (SELECT DISTINCT file_id, layout FROM sheets) s JOIN sections USING (layout)
LEFT JOIN (SELECT * FROM found WHERE place = 1) f USING (file_id, section_no)
WHERE row_no IS DISTINCT FROM title_row
"""
