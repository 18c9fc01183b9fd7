-- Each export's data rows beside its header, if they have its length.
SELECT
    data.export_id, data.row_no, data.model, head.cells AS header,
    [nullif(cell, 'False') FOR cell IN data.cells] AS cells
FROM erp_exports data
JOIN erp_exports head ON head.export_id = data.export_id AND head.model = data.model
WHERE head.row_no = 0 AND data.row_no != 0 AND len(data.cells) = len(head.cells)
