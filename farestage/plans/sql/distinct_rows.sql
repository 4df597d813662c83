SELECT DISTINCT nullif(COLUMNS(*), '') FROM tickets
