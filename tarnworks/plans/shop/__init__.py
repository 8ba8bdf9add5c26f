"""Web shop analytics: the cleaned event table, dashboard tables and the KPIs derived from them."""
