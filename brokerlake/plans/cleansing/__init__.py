"""The load's individual cleansing steps, showing raw input next to cleaned output for debugging incorrect values."""
