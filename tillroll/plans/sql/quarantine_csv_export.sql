SELECT * FROM quarantine_backlog
