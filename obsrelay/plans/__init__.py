"""Jobs over a deployment folder of landed tables.

Every job takes the session and the folder holding the tables and returns a
DataFrame; jobs with side effects (requests, registry versions, quarantine
and receipt tables) write them under the session's shared checkpoint folder
unless a path is given.
"""
