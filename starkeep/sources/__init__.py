"""Sources: the message topic (batch or stream) and folders of CSV exports."""
