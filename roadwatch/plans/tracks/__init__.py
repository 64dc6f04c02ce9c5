"""Track processing. A track is the time-ordered reports of one vehicle on one carriageway."""
