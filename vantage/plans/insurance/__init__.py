"""The monthly insurance feature job and its stages.

``staging`` builds the staged contract table from parties, contracts and
versioned measures; ``feeds`` enriches it with cancellation and claim feeds;
``roles`` resolves persons, life-assured links and role flags; ``holdings``
summarises contracts per customer and product line; ``facts`` builds the
79-column policy and card facts; ``monthly`` rolls them up into the
141-column feature table and stores it month by month.
"""
