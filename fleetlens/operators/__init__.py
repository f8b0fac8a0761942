"""Report operators, grouped by subject: backups, capacity, txlog, activity, audit."""
