"""Average speed control: measuring vehicle speeds over road sections."""
