"""Run configuration analysis: admission rules, launch settings, inventories and change history.

Property keys are matched exactly, nothing is trimmed unless documented, and duplicate rows count once.
"""
