"""IRIs of the standard vocabularies the profiler interprets."""

# Namespaces of the W3C vocabularies used by the statistics and by VoID.
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"
XSD = "http://www.w3.org/2001/XMLSchema#"
VOID = "http://rdfs.org/ns/void#"
# The library's own terms for statistics that VoID does not cover.
STAT = "urn:lodlens:statistics#"

RDF_TYPE = RDF + "type"
RDFS_LABEL = RDFS + "label"
RDFS_CLASS = RDFS + "Class"
RDFS_SUBCLASSOF = RDFS + "subClassOf"
RDFS_SUBPROPERTYOF = RDFS + "subPropertyOf"
OWL_CLASS = OWL + "Class"
OWL_SAMEAS = OWL + "sameAs"
XSD_STRING = XSD + "string"

# XSD integer datatypes and the inclusive value range of each (None = unbounded).
XSD_INTEGER_RANGES = {
    "integer": (None, None),
    "long": (-(2 ** 63), 2 ** 63 - 1),
    "int": (-(2 ** 31), 2 ** 31 - 1),
    "short": (-(2 ** 15), 2 ** 15 - 1),
    "byte": (-(2 ** 7), 2 ** 7 - 1),
    "nonNegativeInteger": (0, None),
    "positiveInteger": (1, None),
    "nonPositiveInteger": (None, 0),
    "negativeInteger": (None, -1),
    "unsignedLong": (0, 2 ** 64 - 1),
    "unsignedInt": (0, 2 ** 32 - 1),
    "unsignedShort": (0, 2 ** 16 - 1),
    "unsignedByte": (0, 2 ** 8 - 1),
}
XSD_DECIMAL = XSD + "decimal"
XSD_FLOATS = (XSD + "float", XSD + "double")
XSD_DATE = XSD + "date"
XSD_DATETIME = XSD + "dateTime"
XSD_BOOLEAN = XSD + "boolean"
XSD_DECIMAL_TYPE = XSD_DECIMAL
