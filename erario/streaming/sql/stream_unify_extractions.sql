-- The budget lines of all PDF records.
SELECT * FROM int_budget_unified WHERE data_source = 'pdf_extraction'
