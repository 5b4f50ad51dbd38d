"""Where tables come from and go to: scans, the legacy and target databases, files and JDBC."""
