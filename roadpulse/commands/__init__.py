"""CLI subcommands.

Every public function in these modules is registered as a subcommand: its name becomes the command name, its
docstring the help text, and its keyword-only parameters the options.
"""
