"""The jobs and reports. A report takes a session and the location of a warehouse or snapshot."""
