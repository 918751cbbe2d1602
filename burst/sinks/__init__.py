"""Writers: versioned runs of reports, the outbox, workbook and mail files, and the ledger of what was handed over."""
