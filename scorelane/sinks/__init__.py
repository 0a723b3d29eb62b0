"""Writers: keyed exports, record files, per-file score files, score lines, JDBC."""
